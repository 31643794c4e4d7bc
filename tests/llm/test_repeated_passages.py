"""Removal of repeated passages against a loop over all word windows; all texts are made up."""

import random
import re

from canopy.llm import repeated_units

SIZE = 28


def removed_spans(spark, texts):
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, removed string")
    rows = repeated_units.remove_passages(docs.repartition(3), SIZE).orderBy("doc_id").collect()
    spans = [[(s["start"], s["end"]) for s in row["removed"]] for row in rows]
    for text, row, own in zip(texts, rows, spans, strict=True):
        left = text
        for start, end in reversed(own):
            left = left[:start] + left[end:]
        assert row["text"] == left
    return spans


def repeated_words(texts):
    """For each text, the places of words inside a window that the corpus had before."""
    seen, found = set(), []
    for text in texts:
        words, own = [w.lower() for w in re.findall(r"\S+", text or "")], set()
        for i in range(len(words) - SIZE + 1):
            window = tuple(words[i : i + SIZE])
            own |= set(range(i, i + SIZE)) if window in seen else set()
            seen.add(window)
        found.append(own)
    return found


def test_only_long_repeats_go_and_wherever_they_start(spark):
    pick = random.Random(4)
    prose = lambda count: [f"W{pick.randrange(3000)}{pick.choice(['', '', ',', '.'])}" for _ in range(count)]
    common = " ".join(prose(9))  # a line that many texts have
    passages = [prose(pick.randrange(51, 110)) for _ in range(40)]
    texts, planted = [], []
    for i in range(160):
        before, passage = prose(pick.randrange(60)), passages[i % 40] if i % 4 else []
        words = before + passage + prose(pick.randrange(60))
        texts.append(pick.choice([" ", "  "]).join(words) + f"\n{common}\n{common}")
        planted.append((len(before), len(before) + len(passage)))
    texts += [None, "", " ", common, common, "same " * 200]
    expected, spans = repeated_words(texts), removed_spans(spark, texts)
    shares = []
    for i, (text, own, repeated) in enumerate(zip(texts, spans, expected, strict=True)):
        places = [m.span() for m in re.finditer(r"\S+", text or "")]
        gone = {w for w, (a, b) in enumerate(places) if any(start <= a and b <= end for start, end in own)}
        assert gone <= repeated
        assert bool(own) <= bool(repeated)
        assert gone == repeated or i >= 160  # a text that only repeats itself keeps its first words
        if i < 160 and repeated & set(range(*planted[i])):
            start, end = planted[i]
            shares.append(len(gone & set(range(start, end))) / (end - start))
    assert len(shares) == 90 and sum(share > 0.5 for share in shares) >= 85 and sum(shares) / len(shares) > 0.8


def test_no_texts(spark):
    assert removed_spans(spark, []) == []
