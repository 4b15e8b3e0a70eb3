"""Small invented documents for the corpus tests, odd rows included."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        # Names that operators might use themselves.
        T.StructField("doc", T.StringType()),
        T.StructField("place", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("score", T.StringType()),
    ]
)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(n))


def texts(seed: int = 3, n: int = 60) -> list:
    """Random prose with shared lines, exact and near copies, nulls, empty, blank and very long texts."""
    rng = random.Random(seed)
    shared = [sentence(rng, 15) + "." for _ in range(4)]
    out = []
    for _ in range(n):
        lines = [sentence(rng, rng.randint(1, 30)).capitalize() for _ in range(rng.randint(1, 5))]
        lines += [rng.choice(shared) for _ in range(rng.randint(0, 2))]
        rng.shuffle(lines)
        out.append("\n".join(lines))
    out += [out[0], out[1], out[1], out[2].replace("a", "b", 1), out[3] + " tail", None, None, "", " ", "\n", "\t \n\n", "one", "One  two\r\n three "]
    out.append(" ".join(out[4:20]) * 20)
    return out


def frame(spark, values, ids=None, sources=None):
    ids = list(range(0, 3 * len(values), 3)) if ids is None else ids
    sources = sources or ["s"] * len(values)
    rows = [(i, t, None, s, None, "x", 7, "y", "z") for i, t, s in zip(ids, values, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
