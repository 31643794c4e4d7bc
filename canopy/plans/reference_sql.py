"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names (census_records, census_lines, scored_rows, run_results, ...).
The test suite runs them in DuckDB and compares with the Spark jobs; they are
independent restatements of the rules, not the jobs' implementation.
"""

from __future__ import annotations

CATEGORY_FIELDS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                   "native_country"]
NUMERIC_TEXT_FIELDS = ["fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _int(c: str) -> str:
    """Lenient text-to-int rule in DuckDB."""
    t = _trim(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) "
            f"WHEN regexp_full_match({t}, '[+-]?[.][0-9]+') THEN 0 END)")


def _label(c: str = "label") -> str:
    return f"(CASE WHEN {_trim(c)} = '>50K' THEN 1 ELSE 0 END)"


def _hash(seed: str, key: str = "record_id") -> str:
    return f"(('0x' || substr(md5(concat_ws('|', '{seed}', CAST({key} AS VARCHAR))), 1, 8))::BIGINT)"


CURRENT = ("(SELECT * FROM census_records QUALIFY row_number() OVER "
           "(PARTITION BY record_id ORDER BY ingested_at DESC) = 1)")
CLEAN_COLUMNS = ", ".join(
    [f"{_label()} AS label", "age"]
    + [f"{_int(f)} AS {f}" if f in NUMERIC_TEXT_FIELDS else f"{_trim(f)} AS {f}" for f in [
        "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship",
        "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country"]]
)
NUMERIC = (f"(SELECT record_id, {_label()} AS label, age, "
           + ", ".join(f"{_int(f)} AS {f}" for f in NUMERIC_TEXT_FIELDS) + f" FROM {CURRENT})")
FEATURES = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

BINARIZE_LABEL_SQL = (f"SELECT DISTINCT record_id, ingested_at, label AS raw_label, {_label()} AS label "
                      "FROM census_records")
CAST_INTS_SQL = f"SELECT record_id, age, " + ", ".join(f"{_int(f)} AS {f}" for f in NUMERIC_TEXT_FIELDS) + \
    f" FROM {CURRENT}"
TRIM_STRINGS_SQL = "SELECT record_id, " + ", ".join(f"{_trim(f)} AS {f}" for f in CATEGORY_FIELDS) + \
    f" FROM {CURRENT}"
SELECT_FEATURES_SQL = f"SELECT record_id, label, {', '.join(FEATURES)} FROM {NUMERIC}"
CLEAN_CURRENT_SQL = f"SELECT record_id, {CLEAN_COLUMNS} FROM {CURRENT}"
LATEST_VERSIONS_SQL = f"SELECT * FROM {CURRENT}"
DROP_COLUMNS_SQL = ("SELECT record_id, age, workclass, fnlwgt, education, education_num, marital_status, "
                    "occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, "
                    "native_country FROM census_records")
PREVIEW_ROWS_SQL = "SELECT * FROM census_records ORDER BY record_id, ingested_at LIMIT 20"

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows"
    for t in ("census_records", "census_lines", "scored_rows")
)
CLASS_DISTRIBUTION_SQL = (f"SELECT label AS raw_label, {_label()} AS label, count(*)::BIGINT AS rows "
                          f"FROM {CURRENT} GROUP BY 1, 2")
_LONG = " UNION ALL ".join(f"SELECT '{f}' AS field, {_trim(f)} AS value, {_label()} AS y FROM {CURRENT}"
                           for f in CATEGORY_FIELDS)
DISTINCT_VALUES_SQL = (f"SELECT field AS column_name, value, count(*)::BIGINT AS rows FROM ({_LONG}) "
                       "WHERE value IS NOT NULL GROUP BY 1, 2")
CATEGORY_TARGET_RATES_SQL = (f"SELECT field, value, count(*)::BIGINT AS rows, sum(y)::BIGINT AS positives, "
                             f"sum(y) / count(*) AS positive_rate FROM ({_LONG}) GROUP BY 1, 2")
STRING_INDEX_VOCABULARY_SQL = (
    f"SELECT field, value, rows, (row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1)::INTEGER "
    f"AS idx FROM (SELECT field, value, count(*)::BIGINT AS rows FROM ({_LONG}) WHERE value IS NOT NULL "
    "GROUP BY 1, 2)"
)
CENSUS_OFFICE_SUMMARY_SQL = (
    f"SELECT office_id, count(*)::BIGINT AS records, sum({_label()})::BIGINT AS positives, "
    f"sum({_label()}) / count(*) AS positive_rate, avg(age) AS mean_age, avg({_int('hours_per_week')}) "
    f"AS mean_hours FROM {CURRENT} GROUP BY 1"
)
WEEKLY_CLASS_SHARE_SQL = (
    f"SELECT office_id, CAST(date_trunc('week', timezone('UTC', collected_at)) AS DATE) AS week, "
    f"count(*)::BIGINT AS records, sum({_label()})::BIGINT AS positives, sum({_label()}) / count(*) "
    f"AS positive_rate FROM {CURRENT} GROUP BY 1, 2"
)
DELIVERY_AUDIT_SQL = (
    "SELECT office_id, count(*)::BIGINT AS deliveries, count(DISTINCT record_id)::BIGINT AS records, "
    "(count(*) - count(DISTINCT (record_id, ingested_at)))::BIGINT AS exact_repeats, "
    "(count(DISTINCT (record_id, ingested_at)) - count(DISTINCT record_id))::BIGINT AS resubmissions, "
    "sum(CASE WHEN epoch_us(ingested_at) - epoch_us(collected_at) > 259200000000 THEN 1 ELSE 0 END)"
    "::BIGINT AS late, max(epoch_us(ingested_at) - epoch_us(collected_at)) / 3600000000.0 AS max_delay_hours "
    "FROM census_records GROUP BY 1"
)
_PROFILE_FIELDS = ["age"] + CATEGORY_FIELDS + NUMERIC_TEXT_FIELDS + ["label"]
CENSUS_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {f} IS NULL)::BIGINT AS nulls, "
    + (f"0::BIGINT AS unknowns, count(*) FILTER (WHERE age < 17 OR age > 90)::BIGINT AS invalid, "
       if f == "age" else
       f"count(*) FILTER (WHERE {_trim(f)} = '?')::BIGINT AS unknowns, "
       + (f"count(*) FILTER (WHERE {f} IS NOT NULL AND {_int(f)} IS NULL)::BIGINT AS invalid, "
          if f in NUMERIC_TEXT_FIELDS else "0::BIGINT AS invalid, "))
    + (f"count(DISTINCT {f})::BIGINT AS distinct_values " if f == "age" else
       f"count(DISTINCT {_trim(f)})::BIGINT AS distinct_values ")
    + f"FROM {CURRENT}"
    for f in _PROFILE_FIELDS
)
_CLEAN = f"(SELECT {CLEAN_COLUMNS} FROM {CURRENT})"
_CELL_BYTES = " + ".join(
    [f"(CASE WHEN {c} IS NULL THEN 0 ELSE 4 END)" for c in ["label", "age"] + NUMERIC_TEXT_FIELDS]
    + [f"coalesce(octet_length(encode({c})), 0)" for c in CATEGORY_FIELDS]
)
TABLE_SIZE_SQL = (f"SELECT count(*)::BIGINT AS rows, sum({_CELL_BYTES})::BIGINT AS logical_bytes, "
                  f"sum({_CELL_BYTES}) / count(*) AS bytes_per_row FROM {_CLEAN}")

_SLUGS = (f"SELECT field, value, lower(field || '_' || replace(replace(value, '-', '_'), '?', 'unknown')) AS slug "
          f"FROM (SELECT DISTINCT field, value FROM ({_LONG}) WHERE value IS NOT NULL)")
_OTHER_COLUMNS = ["record_id", "office_id", "collected_at", "ingested_at", "age", "fnlwgt", "education_num",
                  "capital_gain", "capital_loss", "hours_per_week", "label"]
CATEGORY_SLUG_SQL = (
    f"SELECT field, value, slug, (count(*) OVER (PARTITION BY field, slug) > 1 OR slug IN "
    f"({', '.join(repr(c) for c in _OTHER_COLUMNS)})) AS collides FROM ({_SLUGS})"
)

_VOCAB = (f"(SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1) AS idx, "
          f"count(*) OVER (PARTITION BY field) AS n FROM (SELECT field, value, count(*) AS rows FROM ({_LONG}) "
          "WHERE value IS NOT NULL GROUP BY 1, 2))")
STRING_INDEX_SQL = (
    f"SELECT c.record_id, c.label, {', '.join('c.' + f for f in FEATURES)}, "
    + ", ".join(
        f"coalesce((SELECT idx FROM {_VOCAB} v WHERE v.field = '{f}' AND v.value = c.{f}), "
        f"(SELECT max(n) FROM {_VOCAB} v WHERE v.field = '{f}'), 0)::INTEGER AS {f}_idx"
        for f in CATEGORY_FIELDS)
    + f" FROM (SELECT record_id, {CLEAN_COLUMNS} FROM {CURRENT}) c"
)

REPLICATE_SQL = (f"SELECT record_id, copy::INTEGER AS copy, label, {', '.join(FEATURES)} "
                 f"FROM {NUMERIC}, range(1, 11) t(copy)")
RANDOM_SPLIT_SQL = (f"SELECT record_id, CASE WHEN {_hash('split-42')} / 4294967296.0 < 0.5 THEN 'train' "
                    f"ELSE 'test' END AS side FROM {CURRENT}")
KFOLD_ASSIGN_SQL = (f"SELECT record_id, least(floor({_hash('fold-42')} / 4294967296.0 * 2), 1)::INTEGER AS fold "
                    f"FROM {CURRENT}")
EXACT_SPLIT_SQL = (
    f"SELECT record_id, CASE WHEN row_number() OVER (ORDER BY {_hash('order-42')}, record_id) <= "
    f"ceil(0.5 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side FROM {CURRENT}"
)
STRATIFIED_KFOLD_SQL = (
    f"SELECT record_id, label, ((row_number() OVER (PARTITION BY label ORDER BY {_hash('order-strat-42')}, "
    f"record_id) - 1) % 5)::INTEGER AS fold FROM {NUMERIC}"
)
LABELED_POINTS_SQL = (f"SELECT record_id, label::DOUBLE AS label, [{', '.join(f + '::DOUBLE' for f in FEATURES)}] "
                      f"AS features FROM {NUMERIC} WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
ASSEMBLE_FEATURES_SQL = (f"SELECT record_id, [{', '.join(f + '::DOUBLE' for f in FEATURES)}] AS features "
                         f"FROM {NUMERIC} WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES))

LABEL_PREDICTION_PAIRS_SQL = "SELECT run_id, label, prediction, count(*)::BIGINT AS rows FROM scored_rows GROUP BY 1, 2, 3"
TEST_ERROR_SQL = ("SELECT run_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label <> prediction)::BIGINT "
                  "AS errors, count(*) FILTER (WHERE label <> prediction) / count(*) AS test_error "
                  "FROM scored_rows GROUP BY 1")
MISCLASSIFIED_ROWS_SQL = "SELECT * FROM scored_rows WHERE label <> prediction"
_POINTS = (
    "(SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, "
    "CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN P > 0 THEN tp / P END AS recall "
    "FROM (SELECT run_id, threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, "
    "sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N "
    "FROM (SELECT run_id, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label <> 1) AS neg FROM scored_rows GROUP BY 1, 2) "
    "WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"
)
CURVE_POINTS_SQL = f"SELECT * FROM {_POINTS}"
AREA_UNDER_ROC_SQL = (
    "SELECT run_id, CASE WHEN bool_or(tpr IS NULL OR fpr IS NULL) THEN NULL ELSE "
    "sum((fpr - fpr0) * (tpr + tpr0) / 2) END AS area_under_roc FROM (SELECT run_id, tpr, fpr, "
    "coalesce(lag(tpr) OVER w, 0) AS tpr0, coalesce(lag(fpr) OVER w, 0) AS fpr0 FROM "
    f"{_POINTS} WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC)) GROUP BY 1"
)
AREA_UNDER_PR_SQL = (
    "SELECT run_id, CASE WHEN bool_or(recall IS NULL) THEN NULL ELSE "
    "sum((recall - r0) * (precision + p0) / 2) END AS area_under_pr FROM (SELECT run_id, recall, precision, "
    "coalesce(lag(recall) OVER w, 0) AS r0, coalesce(lag(precision) OVER w, precision) AS p0 FROM "
    f"{_POINTS} WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC)) GROUP BY 1"
)
CONFUSION_BY_CATEGORY_SQL = (
    f"SELECT s.run_id, {_trim('c.workclass')} AS category, count(*)::BIGINT AS rows, "
    "count(*) FILTER (WHERE s.label <> s.prediction)::BIGINT AS errors, "
    "count(*) FILTER (WHERE s.label = 1)::BIGINT AS positives, "
    "count(*) FILTER (WHERE s.label <> s.prediction) / count(*) AS error_rate "
    f"FROM scored_rows s LEFT JOIN {CURRENT} c USING (record_id) GROUP BY 1, 2"
)

RUNS = "(SELECT DISTINCT * FROM run_results)"
DERIVE_COLUMNS_SQL = (
    "SELECT run_id, dataset_size / 100000000.0 AS size_1e8, time / 60.0 AS time_minutes, "
    "time - train_time AS other_time, CASE WHEN train_time <> 0 THEN dataset_rows / train_time END "
    f"AS rows_per_second FROM {RUNS}"
)
ROUND_NUMERIC_SQL = (
    "SELECT run_id, dataset_size_num, dataset_rows, dataset_size, number_of_cores, "
    + ", ".join(f"round_even({c} * 100.0, 0) / 100.0 AS {c}" for c in ("train_time", "predict_time", "time"))
    + f" FROM {RUNS}"
)
SCALE_FACTORS_SQL = (
    "WITH r AS " + RUNS + ", b AS (SELECT series_id, trainer, arg_min(dataset_size, "
    "(dataset_size_num, number_of_cores, started_at, run_id)) AS bs, arg_min(train_time, "
    "(dataset_size_num, number_of_cores, started_at, run_id)) AS bt FROM r WHERE train_time IS NOT NULL AND "
    "train_time <> 0 GROUP BY 1, 2) SELECT run_id, r.series_id, r.trainer, dataset_size_num, "
    "CASE WHEN bs <> 0 THEN dataset_size / bs END AS sf_dataset_size, "
    "CASE WHEN bt <> 0 THEN train_time / bt END AS sf_train_time, "
    "CASE WHEN bs <> 0 THEN dataset_size / bs END - CASE WHEN bt <> 0 THEN train_time / bt END AS sf_difference "
    "FROM r LEFT JOIN b USING (series_id, trainer)"
)
CORE_SPEEDUP_SQL = (
    "WITH r AS (SELECT * FROM " + RUNS + " WHERE experiment = 'cores'), b AS (SELECT series_id, "
    "arg_min(train_time, (number_of_cores, started_at, run_id)) AS bt, arg_min(number_of_cores, "
    "(number_of_cores, started_at, run_id)) AS bc FROM r WHERE train_time IS NOT NULL AND train_time <> 0 "
    "GROUP BY 1) SELECT run_id, series_id, number_of_cores, CASE WHEN train_time <> 0 THEN bt / train_time END "
    "AS speedup, CASE WHEN train_time <> 0 AND number_of_cores <> 0 THEN bt / train_time * bc / number_of_cores "
    "END AS efficiency FROM r LEFT JOIN b USING (series_id)"
)
SERIES_CROSSOVER_SQL = (
    "WITH c AS (SELECT * FROM " + RUNS + " WHERE experiment = 'compare'), p AS (SELECT series_id, "
    "dataset_size_num, max(dataset_rows) FILTER (WHERE trainer = 'pyspark' AND train_time IS NOT NULL)::DOUBLE AS x, "
    "max(train_time) FILTER (WHERE trainer = 'pyspark') AS a, max(train_time) FILTER (WHERE trainer = 'sklearn') AS b "
    "FROM c GROUP BY 1, 2 HAVING count(train_time) FILTER (WHERE trainer = 'pyspark') = 1 AND "
    "count(train_time) FILTER (WHERE trainer = 'sklearn') = 1), s AS (SELECT series_id, x AS x1, a AS a1, a - b AS d1, "
    "lag(x) OVER w AS x0, lag(a) OVER w AS a0, lag(a - b) OVER w AS d0 FROM p WINDOW w AS (PARTITION BY series_id "
    "ORDER BY x)) SELECT series_id, x0 + d0 / (d0 - d1) * (x1 - x0) AS crossing_x, a0 + d0 / (d0 - d1) * (a1 - a0) "
    "AS crossing_y FROM s WHERE d0 <> 0 AND d1 <> 0 AND sign(d0) <> sign(d1) UNION ALL SELECT series_id, x1, a1 "
    "FROM s WHERE d1 = 0"
)

_LINE = "regexp_replace(line, '\\r$', '')"
_PARTS = f"string_split({_LINE}, ',')"
_CENSUS_FIELD_NAMES = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
                       "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
                       "native_country", "label"]
READ_CSV_SCHEMA_SQL = (
    "SELECT file_name, line_no, " + ", ".join(
        (f"CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS age" if i == 0
         else f"p[{i + 1}] AS {f}") for i, f in enumerate(_CENSUS_FIELD_NAMES))
    + f" FROM (SELECT file_name, line_no, {_PARTS} AS p, {_LINE} AS t FROM census_lines) WHERE trim(t, ' ') <> ''"
)


def _unq(x: str) -> str:
    t = _trim(x)
    return (f"(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN {t}[2:length({t}) - 1] ELSE {t} END)")


CENSUS_INGEST_CLEAN_SQL = (
    "SELECT file_name, line_no, "
    + f"CASE WHEN {_trim(_unq('p[15]'))} = '>50K' THEN 1 ELSE 0 END AS label, "
    + ", ".join(
        (f"{_int(_unq(f'p[{i + 1}]'))} AS {f}" if f in ["age"] + NUMERIC_TEXT_FIELDS
         else f"{_trim(_unq(f'p[{i + 1}]'))} AS {f}") for i, f in enumerate(_CENSUS_FIELD_NAMES[:-1]))
    + f" FROM (SELECT file_name, line_no, {_PARTS} AS p, {_LINE} AS t FROM census_lines) WHERE trim(t, ' ') <> ''"
)

_MEDIANS = {f: f"(SELECT quantile_disc({f}, 0.5) FROM {_CLEAN})" for f in FEATURES}
_BLANK = {f: f"({f} IS NULL AND {m} IS NOT NULL)" for f, m in _MEDIANS.items()} | {
    f: f"(coalesce({f}, '') = '')" for f in CATEGORY_FIELDS}
COMPLETE_TRAINING_TABLE_SQL = (
    "SELECT record_id, label, "
    + ", ".join(f"coalesce({f}, {_MEDIANS[f]}) AS {f}" if f in _MEDIANS else f"coalesce(nullif({f}, ''), '?') AS {f}"
                for f in _CENSUS_FIELD_NAMES[:-1])
    + f", ({' + '.join(f'{b}::INTEGER' for b in _BLANK.values())})::INTEGER AS filled "
    f"FROM (SELECT record_id, {CLEAN_COLUMNS} FROM {CURRENT})"
)


def _drift(field: str) -> str:
    """One field of the comparison between current records and new lines."""
    numeric = field in FEATURES
    share = lambda side: f"sum({side}) OVER ({'ORDER BY v' if numeric else 'PARTITION BY v'}) / sum({side}) OVER ()"
    gap = f"abs({share('o')} - {share('n')})"
    values = f"(SELECT v, sum(o) AS o, sum(n) AS n FROM b WHERE v IS NOT NULL GROUP BY v)"
    total = "max(g)" if numeric else "sum(g) / 2"
    count = lambda side, missing: f"(SELECT coalesce(sum({side}), 0)::BIGINT FROM b WHERE v IS {'' if missing else 'NOT '}NULL)"
    return (
        f"(WITH b AS (SELECT {field} AS v, 1 AS o, 0 AS n FROM cur UNION ALL SELECT {field}, 0, 1 FROM fresh) "
        f"SELECT '{field}' AS feature, {count('o', False)} AS current_values, {count('o', True)} AS current_missing, "
        f"{count('n', False)} AS new_values, {count('n', True)} AS new_missing, "
        f"(SELECT CASE WHEN {count('o', False)} > 0 AND {count('n', False)} > 0 THEN {total} END "
        f"FROM (SELECT {gap} AS g FROM {values})) AS distance)"
    )


NEW_DATA_DRIFT_SQL = (
    f"WITH cur AS MATERIALIZED {_CLEAN}, fresh AS MATERIALIZED ({CENSUS_INGEST_CLEAN_SQL}) "
    + " UNION ALL ".join(_drift(f) for f in FEATURES + CATEGORY_FIELDS)
)
_NUM_POS = [1, 3, 5, 11, 12, 13]
VALIDATE_CENSUS_LINES_SQL = (
    "SELECT file_name, line_no, reason, fields FROM (SELECT file_name, line_no, len(p)::INTEGER AS fields, "
    "CASE WHEN trim(t, ' ') = '' THEN 'blank' WHEN len(p) < 15 THEN 'short' WHEN len(p) > 15 THEN 'long' "
    "WHEN " + " OR ".join(f"NOT ({_trim(f'p[{i}]')} = '?' OR {_int(f'p[{i}]')} IS NOT NULL)" for i in _NUM_POS)
    + f" THEN 'bad_number' WHEN {_trim('p[15]')} NOT IN ('>50K', '<=50K') THEN 'bad_label' END AS reason "
    f"FROM (SELECT file_name, line_no, {_PARTS} AS p, {_LINE} AS t FROM census_lines)) WHERE reason IS NOT NULL"
)

WRITE_CSV_SQL = ("SELECT run_id, series_id, experiment, environment, trainer, number_of_cores, dataset_size_num, "
                 "dataset_rows, dataset_size, train_time, predict_time, time, started_at FROM " + RUNS)
STREAM_CENSUS_CLEAN_SQL = (
    f"SELECT record_id, ingested_at, office_id, collected_at, {CLEAN_COLUMNS} FROM "
    "(SELECT DISTINCT * FROM census_records)"
)

_PREFIXES = [("Garantie-du-passage-a-l-echelle_", "volume"),
             ("Necessite-de-la-distribution-de-l-apprentissage_", "cores"),
             ("Decisiontree_compare_", "compare")]
_SWEEP = ",train_time,predict_time,time,dataset_rows,dataset_size_num,dataset_size,number_of_cores"
_CLOUD = ",time,dataset_rows,dataset_size_num,dataset_size,number_of_cores"
_CMP = (",dataset_size_num,dataset_size,pyspark_time,pyspark_train_time,pyspark_predict_time,"
        "sklearn_time,sklearn_train_time,sklearn_predict_time")
_EXPERIMENT = "CASE " + " ".join(f"WHEN starts_with(file_name, '{p}') THEN '{e}'" for p, e in _PREFIXES) + " END"
_ENVIRONMENT = "CASE " + " ".join(
    f"WHEN starts_with(file_name, '{p}') THEN split_part(substr(file_name, {len(p) + 1}), '_', 1)"
    for p, _ in _PREFIXES) + " END"
RESULT_LINES = (
    "(SELECT d.file_name, d.line_no, string_split(d.t, ',') AS v, string_split(h.header, ',') AS names, h.header, "
    f"{_EXPERIMENT.replace('file_name', 'd.file_name')} AS experiment, "
    f"{_ENVIRONMENT.replace('file_name', 'd.file_name')} AS environment "
    "FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM result_files WHERE line_no > 1) d "
    "JOIN (SELECT file_name, regexp_replace(line, '\\r$', '') AS header FROM result_files WHERE line_no = 1) h "
    "USING (file_name) WHERE trim(d.t, ' ') <> '')"
)


def _num(name: str) -> str:
    return f"TRY_CAST(trim(v[list_position(names, '{name}')], ' ') AS DOUBLE)"


_ROW_INDEX = "CAST(TRY_CAST(trim(v[1], ' ') AS DOUBLE) AS INTEGER)"
_KNOWN = (f"((experiment IN ('volume', 'cores') AND header IN ('{_SWEEP}', '{_CLOUD}')) "
          f"OR (experiment = 'compare' AND header = '{_CMP}'))")
RESULT_FILES_LOAD_SQL = (
    f"SELECT file_name, {_ROW_INDEX} AS row_index, 'pyspark' AS trainer, experiment, environment, "
    f"CAST({_num('number_of_cores')} AS INTEGER) AS number_of_cores, "
    f"CAST({_num('dataset_size_num')} AS INTEGER) AS dataset_size_num, "
    f"CAST({_num('dataset_rows')} AS BIGINT) AS dataset_rows, CAST({_num('dataset_size')} AS BIGINT) AS dataset_size, "
    f"{_num('train_time')} AS train_time, {_num('predict_time')} AS predict_time, {_num('time')} AS time "
    f"FROM {RESULT_LINES} WHERE {_KNOWN} AND experiment <> 'compare' UNION ALL "
    f"SELECT file_name, {_ROW_INDEX}, t.trainer, experiment, environment, "
    "TRY_CAST(regexp_extract(file_name, '_([0-9]+)_CORES', 1) AS INTEGER), "
    f"CAST({_num('dataset_size_num')} AS INTEGER), NULL::BIGINT, CAST({_num('dataset_size')} AS BIGINT), "
    "CASE WHEN t.trainer = 'pyspark' THEN " + _num("pyspark_train_time") + " ELSE " + _num("sklearn_train_time")
    + " END, CASE WHEN t.trainer = 'pyspark' THEN " + _num("pyspark_predict_time") + " ELSE "
    + _num("sklearn_predict_time") + " END, CASE WHEN t.trainer = 'pyspark' THEN " + _num("pyspark_time")
    + " ELSE " + _num("sklearn_time") + f" END FROM {RESULT_LINES}, (VALUES ('pyspark'), ('sklearn')) t(trainer) "
    f"WHERE {_KNOWN} AND experiment = 'compare'"
)
READ_CSV_INFERRED_SQL = (
    f"SELECT file_name, {_ROW_INDEX} AS row_index, {_num('train_time')} AS train_time, "
    f"CAST({_num('predict_time')} AS INTEGER) AS predict_time, {_num('time')} AS time, "
    f"CAST({_num('dataset_rows')} AS BIGINT) AS dataset_rows, CAST({_num('dataset_size_num')} AS INTEGER) "
    f"AS dataset_size_num, CAST({_num('dataset_size')} AS BIGINT) AS dataset_size, "
    f"CAST({_num('number_of_cores')} AS INTEGER) AS number_of_cores FROM {RESULT_LINES} WHERE header = '{_SWEEP}'"
)


def _r(x: str, d: int = 2) -> str:
    return f"round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0"


CORE_SCALING_REPORT_SQL = (
    f"WITH r AS (SELECT file_name, {_ROW_INDEX} AS row_index, CAST({_num('number_of_cores')} AS INTEGER) AS cores, "
    f"{_num('dataset_size')} AS size, CASE WHEN list_contains(names, 'train_time') THEN {_num('train_time')} "
    f"ELSE {_num('time')} END AS tt FROM {RESULT_LINES} WHERE starts_with(file_name, '{_PREFIXES[1][0]}')), "
    "b AS (SELECT file_name, arg_min(tt, (cores, row_index)) AS bt FROM r GROUP BY 1) "
    f"SELECT file_name, cores AS number_of_cores, {_r('size / 100000000.0')} AS size_1e8, {_r('tt')} AS train_time, "
    f"{_r('CASE WHEN bt <> 0 AND tt <> 0 THEN bt / tt END')} AS speedup FROM r JOIN b USING (file_name)"
)
VOLUME_SCALING_REPORT_SQL = (
    f"WITH r AS (SELECT file_name, {_ROW_INDEX} AS row_index, CAST({_num('dataset_size_num')} AS INTEGER) AS k, "
    f"{_num('dataset_size')} AS size, {_num('train_time')} AS tt FROM {RESULT_LINES} "
    f"WHERE starts_with(file_name, '{_PREFIXES[0][0]}')), "
    "b AS (SELECT file_name, arg_min(size, (k, row_index)) AS bs, arg_min(tt, (k, row_index)) AS bt FROM r GROUP BY 1), "
    "s AS (SELECT *, CASE WHEN bs <> 0 THEN size / bs END AS fs, CASE WHEN bt <> 0 THEN tt / bt END AS ft "
    "FROM r JOIN b USING (file_name)) "
    f"SELECT file_name, row_index, k AS dataset_size_num, {_r('size / 100000000.0')} AS size_1e8, "
    f"{_r('tt')} AS train_time, {_r('fs')} AS sf_dataset_size, {_r('ft')} AS sf_train_time, "
    f"{_r('fs - ft')} AS sf_difference FROM s"
)

_CMP_POINTS = " UNION ALL ".join(
    f"SELECT file_name, '{m}' AS metric, {_r(_num('dataset_size') + ' / 100000000.0', 4)} AS x, "
    f"{_r(_num('pyspark_' + m), 4)} AS a, {_r(_num('sklearn_' + m), 4)} AS b FROM {RESULT_LINES} "
    f"WHERE starts_with(file_name, '{_PREFIXES[2][0]}')"
    for m in ("train_time", "time")
)
TRAINER_COMPARISON_REPORT_SQL = (
    f"WITH p AS (SELECT * FROM ({_CMP_POINTS}) WHERE x IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL), "
    "s AS (SELECT file_name, metric, x AS x1, a AS a1, a - b AS d1, lag(x) OVER w AS x0, lag(a) OVER w AS a0, "
    "lag(a - b) OVER w AS d0 FROM p WINDOW w AS (PARTITION BY file_name, metric ORDER BY x)) "
    "SELECT file_name, metric, x0 + d0 / (d0 - d1) * (x1 - x0) AS crossing_x, a0 + d0 / (d0 - d1) * (a1 - a0) "
    "AS crossing_y FROM s WHERE d0 <> 0 AND d1 <> 0 AND sign(d0) <> sign(d1) "
    "UNION ALL SELECT file_name, metric, x1, a1 FROM s WHERE d1 = 0"
)


def _entropy(p: str, n: str) -> str:
    q = f"({p})::DOUBLE / ({n})"
    return f"(CASE WHEN ({n}) = 0 OR {q} <= 0 OR {q} >= 1 THEN 0.0 ELSE -({q} * log2({q}) + (1 - {q}) * log2(1 - {q})) END)"


def exact_tree_sql(max_depth: int = 5, min_split: int = 2) -> tuple[str, str]:
    """(node table, scored rows) of the exact entropy tree, one CTE step per level."""
    feats = ", ".join(f"{f}::DOUBLE AS f{i}" for i, f in enumerate(FEATURES))
    ctes = [f"a0 AS (SELECT record_id, label AS y, {feats}, 1::BIGINT AS node FROM {NUMERIC} WHERE "
            + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES) + ")"]
    value_of = "CASE n.fidx " + " ".join(f"WHEN {i} THEN a.f{i}" for i in range(len(FEATURES))) + " END"
    names = "CASE fidx " + " ".join(f"WHEN {i} THEN '{f}'" for i, f in enumerate(FEATURES)) + " END"
    for d in range(max_depth + 1):
        long = " UNION ALL ".join(f"SELECT node, {i} AS fidx, f{i} AS value, y FROM a{d}" for i in range(len(FEATURES)))
        gain = (f"round({_entropy('P', 'N')} - (ln::DOUBLE / N * {_entropy('lp', 'ln')} + (N - ln)::DOUBLE / N * "
                f"{_entropy('P - lp', 'N - ln')}), 12)")
        ctes.append(
            f"c{d} AS (SELECT node, fidx, value, sum(n) OVER (PARTITION BY node, fidx ORDER BY value ROWS BETWEEN "
            "UNBOUNDED PRECEDING AND CURRENT ROW) AS ln, sum(p) OVER (PARTITION BY node, fidx ORDER BY value ROWS "
            "BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp, sum(n) OVER (PARTITION BY node, fidx) AS N, "
            "sum(p) OVER (PARTITION BY node, fidx) AS P, lead(value) OVER (PARTITION BY node, fidx ORDER BY value) "
            f"AS nxt FROM (SELECT node, fidx, value, count(*) AS n, sum(y) AS p FROM ({long}) GROUP BY 1, 2, 3))")
        ctes.append(
            f"b{d} AS (SELECT node, fidx, thr FROM (SELECT node, fidx, (value + nxt) / 2 AS thr, {gain} AS gain, "
            f"row_number() OVER (PARTITION BY node ORDER BY {gain} DESC, fidx, (value + nxt) / 2) AS rk FROM c{d} "
            f"WHERE nxt IS NOT NULL) WHERE rk = 1 AND gain > 0)")
        can = f"{d} < {max_depth} AND t.N >= {min_split}"
        ctes.append(
            f"n{d} AS (SELECT t.node, {d} AS depth, CASE WHEN {can} THEN b.fidx END AS fidx, CASE WHEN {can} THEN "
            f"b.thr END AS thr, t.N AS rows, t.P AS positives FROM (SELECT node, max(N) AS N, max(P) AS P FROM c{d} "
            f"WHERE fidx = 0 GROUP BY 1) t LEFT JOIN b{d} b USING (node))")
        if d < max_depth:
            ctes.append(
                f"a{d + 1} AS (SELECT a.record_id, a.y, {', '.join(f'a.f{i}' for i in range(len(FEATURES)))}, "
                f"2 * a.node + CASE WHEN {value_of} > n.thr THEN 1 ELSE 0 END AS node FROM a{d} a JOIN n{d} n "
                "ON a.node = n.node WHERE n.fidx IS NOT NULL)")
    nodes = " UNION ALL ".join(f"SELECT * FROM n{d}" for d in range(max_depth + 1))
    ctes.append(f"nodes AS ({nodes})")
    ctes += _routing_ctes(max_depth, value_of)
    head = "WITH " + ",\n".join(ctes) + " "
    node_sql = (head + f"SELECT node AS node_id, depth, {names} AS feature, thr AS threshold, rows::BIGINT AS rows, "
                "positives::BIGINT AS positives, CASE WHEN 2 * positives > rows THEN 1 ELSE 0 END AS prediction "
                "FROM nodes")
    scored = " UNION ALL ".join(
        f"SELECT a.record_id, a.y AS label, CASE WHEN 2 * n.positives > n.rows THEN 1 ELSE 0 END AS prediction, "
        f"n.positives::DOUBLE / n.rows AS probability FROM a{d} a JOIN n{d} n ON a.node = n.node WHERE n.fidx IS NULL"
        for d in range(max_depth + 1))
    return node_sql, head + scored


def _routing_ctes(max_depth: int, value_of: str) -> list[str]:
    """Route every distinct delivery with complete features through the levels n0..n<max_depth>."""
    feats = ", ".join(f"{_int(f) if f in NUMERIC_TEXT_FIELDS else f}::DOUBLE AS f{i}" for i, f in enumerate(FEATURES))
    out = [f"r0 AS (SELECT * FROM (SELECT DISTINCT record_id, ingested_at, {feats}, 1::BIGINT AS node FROM "
           "census_records) WHERE " + " AND ".join(f"f{i} IS NOT NULL" for i in range(len(FEATURES))) + ")"]
    for d in range(max_depth):
        out.append(
            f"r{d + 1} AS (SELECT a.record_id, a.ingested_at, {', '.join(f'a.f{i}' for i in range(len(FEATURES)))}, "
            f"2 * a.node + CASE WHEN {value_of} > n.thr THEN 1 ELSE 0 END AS node FROM r{d} a JOIN n{d} n "
            "ON a.node = n.node WHERE n.fidx IS NOT NULL)")
    return out


def _stream_scores_sql(max_depth: int = 5) -> str:
    head = exact_tree_sql(max_depth, 2)[1].split(" SELECT a.record_id, a.y AS label")[0]
    return head + " " + " UNION ALL ".join(
        f"SELECT a.record_id, a.ingested_at, CASE WHEN 2 * n.positives > n.rows THEN 1 ELSE 0 END AS prediction, "
        f"n.positives::DOUBLE / n.rows AS probability FROM r{d} a JOIN n{d} n ON a.node = n.node "
        "WHERE n.fidx IS NULL" for d in range(max_depth + 1))


def _error_by_depth_sql(max_depth: int = 10) -> str:
    head = exact_tree_sql(max_depth, 2)[1].split(" SELECT a.record_id, a.y AS label")[0]
    wrong = "CASE WHEN 2 * positives > rows THEN rows - positives ELSE positives END"
    return head + (
        f" SELECT d::INTEGER AS depth, count(*)::BIGINT AS nodes, count(*) FILTER (WHERE fidx IS NULL OR depth = d)"
        f"::BIGINT AS leaves, sum(CASE WHEN fidx IS NULL OR depth = d THEN {wrong} ELSE 0 END)::DOUBLE / "
        f"(SELECT rows FROM n0) AS training_error FROM nodes, range(0, {max_depth + 1}) t(d) WHERE depth <= d "
        "GROUP BY d")


TRAIN_TREE_EXACT_SQL, PREDICT_SQL = exact_tree_sql(5, 2)
STREAM_SCORE_CENSUS_SQL = _stream_scores_sql(5)
TRAINING_ERROR_BY_DEPTH_SQL = _error_by_depth_sql(10)

WRITE_REPLICATED_SQL = (
    "SELECT f.factor::INTEGER AS factor, (f.factor * b.n)::BIGINT AS rows_written, (f.factor * b.p)::BIGINT "
    "AS positives FROM (SELECT DISTINCT factor FROM replication_plan WHERE environment = 'LOCAL' AND factor >= 1) f, "
    f"(SELECT count(*) AS n, sum(label) AS p FROM {NUMERIC}) b"
)

RENAME_COLUMNS_SQL = ("SELECT run_id AS run, number_of_cores AS cores, train_time AS training_seconds, "
                      f"dataset_size AS dataset_bytes FROM {RUNS} WHERE experiment = 'cores'")

REFERENCE_SQL = {
    "binarize_label": BINARIZE_LABEL_SQL,
    "cast_ints": CAST_INTS_SQL,
    "trim_strings": TRIM_STRINGS_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "sql_over_view": CLEAN_CURRENT_SQL,
    "census_latest_versions": LATEST_VERSIONS_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "row_count": ROW_COUNT_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "category_target_rates": CATEGORY_TARGET_RATES_SQL,
    "string_index_vocabulary": STRING_INDEX_VOCABULARY_SQL,
    "census_office_summary": CENSUS_OFFICE_SUMMARY_SQL,
    "weekly_class_share": WEEKLY_CLASS_SHARE_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "census_quality_profile": CENSUS_QUALITY_PROFILE_SQL,
    "table_size": TABLE_SIZE_SQL,
    "category_slug": CATEGORY_SLUG_SQL,
    "label_prediction_pairs": LABEL_PREDICTION_PAIRS_SQL,
    "test_error": TEST_ERROR_SQL,
    "misclassified_rows": MISCLASSIFIED_ROWS_SQL,
    "curve_points": CURVE_POINTS_SQL,
    "area_under_roc": AREA_UNDER_ROC_SQL,
    "area_under_pr": AREA_UNDER_PR_SQL,
    "confusion_by_category": CONFUSION_BY_CATEGORY_SQL,
    "read_csv_schema": READ_CSV_SCHEMA_SQL,
    "census_ingest_clean": CENSUS_INGEST_CLEAN_SQL,
    "validate_census_lines": VALIDATE_CENSUS_LINES_SQL,
    "stream_census_clean": STREAM_CENSUS_CLEAN_SQL,
    "stream_census_upsert": LATEST_VERSIONS_SQL,
    "complete_training_table": COMPLETE_TRAINING_TABLE_SQL,
    "new_data_drift": NEW_DATA_DRIFT_SQL,
}
