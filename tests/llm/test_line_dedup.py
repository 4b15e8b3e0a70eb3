import hashlib

from corpus import frame, texts
from floorline.llm.line_dedup import ASCII_SPACE, drop_common_lines, line_dedup


def plain(docs, min_chars, min_docs):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(ASCII_SPACE))

    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_rule(spark):
    values = texts()
    want = plain(list(zip(range(0, 3 * len(values), 3), values)), 20, 4)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(frame(spark, values), 20, 4).collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 10


def test_repeated_and_missing_ids(spark):
    line = "a line that is long enough to count in every row of this table"
    ids = [None, None, 1, 1, 2, 9]
    rows = drop_common_lines(frame(spark, [line, line, line, line + "\nb", line, line], ids)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (0, ""), (1, ""), (1, "b"), (2, ""), (9, line)]


def test_empty_table(spark):
    assert drop_common_lines(frame(spark, [])).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, d) in plain(docs, 40, 5).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup(spark, folder).collect()} == want
