import hashlib
from collections import Counter

from corpus import frame, texts
from floorline.llm.fingerprints import likeness, next_documents, weighted_fingerprints, weighted_sampling_fingerprints, with_edited_texts
from pyspark.sql import functions as F


def jaccard(a, b):
    a, b = Counter(a.split(" ")), Counter(b.split(" "))
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_estimate_generalised_jaccard(spark):
    # The samples of one set of words err together, so only many sets show that the estimate is right on average.
    rows, want = [], {}
    for g in ["", *range(39)]:
        words = [f"{g}w{i}" for i in range(40)]
        base = " ".join(words + words[:20])
        others = [" ".join(words[:n] + [f"{g}x{n}.{i}" for i in range(40 - n)] + words[: n // 2]) for n in range(0, 41, 2)]
        rows += [(str(g), i, t) for i, t in enumerate([base, *others])]
        want |= {(str(g), i): jaccard(base, t) for i, t in enumerate([base, *others])}
    prints = weighted_fingerprints(spark.createDataFrame(rows, "g string, id long, text string"), ["g", "id"])
    first = prints.where("id = 0").select("g", F.col("samples").alias("first"))
    got = {(r.g, r.id): r.near for r in prints.join(first, "g").select("g", "id", likeness("samples", "first").alias("near")).collect()}
    errors = [got[k] - want[k] for k in want if k[1]]
    assert all(got[k] == 1 for k in want if not k[1])
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.35


def test_texts_of_one_row_have_the_fingerprints_that_they_have_alone(spark):
    rows = [(0, "a b b c", "a b d"), (1, "", "a"), (2, "e e", "e e")]
    docs = spark.createDataFrame(rows, "id long, text string, other string")
    both = {r.id: (r.one, r.two) for r in weighted_fingerprints(docs, ["id"], {"text": "one", "other": "two"}).collect()}
    one = {r.id: r.samples for r in weighted_fingerprints(docs.select("id", "text"), ["id"]).collect()}
    two = {r.id: r.samples for r in weighted_fingerprints(docs.select("id", F.col("other").alias("text")), ["id"]).collect()}
    assert both == {i: (one[i], two[i]) for i in range(3)} and both[2][0] == both[2][1] and len(one[1]) == 32


def test_long_texts_without_a_common_word_are_unlike(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{i}.{n}" for n in range(16_000))) for i in range(6)], "id long, text string")
    prints = weighted_fingerprints(docs, ["id"])
    pairs = prints.join(prints.select(F.col("id").alias("other"), F.col("samples").alias("others")), F.expr("id < other"))
    assert [r.near for r in pairs.select(likeness("samples", "others").alias("near")).collect()] == [0] * 15


def test_edited_texts(spark):
    values = texts()
    docs = frame(spark, values)
    got = {r.doc[0]: r.edited for r in with_edited_texts(docs, next_documents(docs)).collect()}
    plain = [t or "" for t in values]
    for i, (text, after) in enumerate(zip(plain, plain[1:] + plain[:1])):
        cut = len(text) // 4
        assert got[3 * i] == text[: len(text) - cut] + after[:cut]


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = {r.doc_id: r for r in weighted_sampling_fingerprints(spark, folder).collect()}
    prints = {}
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        cut, row = len(text) // 4, rows[doc_id]
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert row.n_chars == len(text) and prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert text != after or row.near_next == 1
    assert len(rows) == len(docs) and sum(r.near_edited > r.near_next for r in rows.values()) > 0.9 * len(rows)
