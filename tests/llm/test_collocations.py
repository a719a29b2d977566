"""Phrase counts and scores against a plain version that counts every phrase by itself."""

import re
from collections import Counter, defaultdict

from lakeshore.llm import collocations

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, covered, top):
    counts, total = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        total[group] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(AZ)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            for size in (1, 2, 3):
                counts[group].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for group, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(x) == 3 and phrase in (x[:2], x[1:]) and n >= least and 100 * n >= covered * a
                   for x, n in (f.items() if len(phrase) == 2 else ())):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(group, i + 1, p.decode(), -a, l, r, total[group], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


ROWS = [("en", "New York, new york! NEW york is big. The big apple"), ("en", "the big apple. new\tyork is  big\r\nthe the the the"),
        ("en", "of the of the of the of the x"), (None, "É é É é a,b a b"), (None, None), ("de", ""), ("de", " \t\n"),
        ("de", "\x00 \x00 \x00 漢字 漢字 漢字"), ("en", "a" * 50_000 + " b " + "a" * 50_000 + " b"), ("x", "...")]


def frame(spark, rows):
    data = [(g, t, 1, "x", 2) for g, t in rows]
    return spark.createDataFrame(data, "lang string, text string, n int, phrase string, grp int")


def test_equals_counting_every_phrase(spark):
    for least, covered, top in ((1, 50, 100), (2, 50, 3), (3, 101, 100)):
        found = [tuple(r) for r in collocations.mine(frame(spark, ROWS * 2), least, covered, top).collect()]
        assert sorted(found) == plain(ROWS * 2, least, covered, top)


def test_common_words_are_spread_without_changing_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "common_words", lambda texts: {"of", "the", "new"})
    found = [tuple(r) for r in collocations.mine(frame(spark, ROWS * 3), 3).collect()]
    assert sorted(found) == plain(ROWS * 3, 3, 50, 2000)


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_WORDS", 7)
    monkeypatch.setattr(collocations, "CHUNK", 40)
    found = [tuple(r) for r in collocations.mine(frame(spark, ROWS), 1).collect()]
    assert sorted(found) == plain(ROWS, 1, 50, 2000)


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in collocations.mine(docs).collect()) == plain(rows, 10, 50, 2000)


def test_no_rows(spark):
    assert collocations.mine(frame(spark, [])).count() == 0
