"""Document fingerprints by consistent weighted sampling; equal samples estimate generalised Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.llm.common import identified, read_table, stored, string_sha256

#: Samples in a fingerprint.
SAMPLES = 32
#: Bids that are compared in one row. Spark compiles small aggregates only; more would run interpreted.
TOGETHER = 8


def _halves(*seed: Column | str) -> tuple[Column, Column]:
    """Two independent numbers in (0, 1) that depend on the seed alone."""
    drawn = F.xxhash64(*seed)
    return (F.shiftrightunsigned(drawn, 32) + 0.5) / float(1 << 32), (drawn.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) / float(1 << 32)


def _random_numbers(together: int) -> list[Column]:
    """A term's random numbers for the ``together`` samples of one part, drawn from the term's 64-bit hash.

    r and c follow a gamma distribution of shape 2 and b a uniform one. A weight w is
    rounded down to a step, floor(ln w / r + b), and bids ln c - r (step - b) - r.
    """
    columns = []
    for i in range(together):
        k = F.col("part") * together + i
        (r1, r2), (c1, c2) = _halves("term", k, F.lit(1)), _halves("term", k, F.lit(2))
        columns += [(-F.log(r1 * r2)).alias(f"r{i}"), F.log(-F.log(c1 * c2)).alias(f"c{i}"), _halves("term", k, F.lit(3))[0].alias(f"b{i}")]
    return columns


def _bid(i: int, log_weight: str) -> Column:
    """One term's bid for a sample, null without a weight: the rank in the high half, 32 bits of the term's hash and its step in the low half.

    The lowest bid wins. Its low half is the sample: two documents agree on it with
    a probability equal to the generalised Jaccard similarity of their term weights.
    Samples of different terms are equal once in 2^32.
    """
    step = F.floor(F.col(log_weight) / F.col(f"r{i}") + F.col(f"b{i}"))
    rank = ((F.col(f"c{i}") - F.col(f"r{i}") * (step - F.col(f"b{i}") + 1) + 256) * float(1 << 22)).cast("long")
    return F.shiftleft(rank, 32).bitwiseOR(F.col("term").bitwiseXOR(step).bitwiseAND(F.lit(0xFFFFFFFF)))


def weighted_fingerprints(texts: DataFrame, keys: list[str], columns: dict[str, str] | None = None) -> DataFrame:
    """``keys`` and the fingerprint (array of SAMPLES bigints) of every text; ``keys`` identify the rows of ``texts``.

    ``columns`` names the fingerprint of each text column of a row, by default ``samples`` of ``text``. Texts
    of one row that share words are best read together: a word's random numbers are drawn once for all of them.
    Terms are what stands between spaces, weighted by how often they occur; an empty
    text has one empty term.
    """
    columns = columns or {"text": "samples"}
    names = list(columns.values())
    together = max(TOGETHER // len(names), 1)
    versions = F.array(*[F.struct(F.lit(v).alias("version"), F.col(text).alias("text")) for v, text in enumerate(columns)])
    words = texts.select(*keys, F.inline(versions)).select(*keys, "version", F.explode(F.split("text", " ")).alias("word"))
    # The logarithm of no occurrence is null.
    weights = [F.log(F.count(F.when(F.col("version") == v, 1)).cast("double")).alias(f"log_weight{v}") for v in range(len(names))]
    terms = words.select(*keys, "version", F.xxhash64("word").alias("term")).groupBy(*keys, "term").agg(*weights)
    parts = terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // together - 1))))
    drawn = parts.select(*keys, "part", "term", *[f"log_weight{v}" for v in range(len(names))], *_random_numbers(together))
    bids = [F.min(_bid(i, f"log_weight{v}")).alias(f"s{v}_{i}") for v in range(len(names)) for i in range(together)]
    lowest = drawn.groupBy(*keys, "part").agg(*bids)
    samples = [F.array(*[F.col(f"s{v}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(together)]).alias(f"v{v}") for v in range(len(names))]
    in_order = lowest.select(*keys, F.struct("part", *samples).alias("one")).groupBy(*keys).agg(F.array_sort(F.collect_list("one")).alias("parts"))
    return in_order.select(*keys, *[F.flatten(F.col(f"parts.v{v}")).alias(name) for v, name in enumerate(names)])


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprints."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(SAMPLES)


def hex_fingerprint(samples: str) -> Column:
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")), ""))


def _texts(docs: DataFrame) -> DataFrame:
    """``doc`` (id and text hash) and text. An array has the same type before and after it is stored, so that
    grouping and joining on it share one shuffle."""
    return identified(docs).select(F.array("doc.doc_id", "doc.text_hash").alias("doc"), "text")


def next_documents(docs: DataFrame) -> DataFrame:
    """doc, n_chars, next_doc (in ascending id order; the first follows the last), previous_doc and its n_chars.

    Lengths and ids are ordered in ranges; only each range's first and last row meet
    in one task. Exact repeats of a row count once.
    """
    sizes = _texts(docs).select("doc", F.length("text").cast("long").alias("n_chars")).distinct()
    one = F.struct("doc", "n_chars")
    ranged = stored(sizes.repartitionByRange("doc").select(one.alias("one"), F.spark_partition_id().alias("part")), "document-order")
    edges = ranged.groupBy("part").agg(F.min("one").alias("first"), F.max("one").alias("last"))
    all_parts, in_order = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("part")
    edges = edges.select(
        "part",
        F.coalesce(F.lead("first").over(in_order), F.min("first").over(all_parts)).alias("after"),
        F.coalesce(F.lag("last").over(in_order), F.max("last").over(all_parts)).alias("before"),
    )
    within = Window.partitionBy("part").orderBy("one")
    linked = ranged.join(edges, "part").select(
        "one", F.coalesce(F.lead("one").over(within), "after").alias("after"), F.coalesce(F.lag("one").over(within), "before").alias("before")
    )
    return linked.select(
        "one.*", F.col("after.doc").alias("next_doc"), F.col("before.doc").alias("previous_doc"), F.col("before.n_chars").alias("previous_chars")
    )


def with_edited_texts(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Each distinct document with an edited copy: its last quarter replaced by as much of the next one's start.

    ``links`` comes from ``next_documents``.
    """
    texts = _texts(docs).repartition("doc").groupBy("doc").agg(F.first("text").alias("text"))
    linked = texts.join(links, "doc")
    starts = linked.select(
        F.col("previous_doc").alias("doc"), F.expr("left(text, cast(previous_chars div 4 as int))").alias("start")
    )
    edited = F.concat(F.expr("left(text, cast(n_chars - n_chars div 4 as int))"), F.col("start"))
    return linked.join(starts, "doc").select("doc", "text", edited.alias("edited"))


def weighted_sampling_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness to each other and to the next document.

    Repeated rows give one result; documents without an id come first.
    """
    docs = read_table(spark, folder, "documents")
    links = stored(next_documents(docs), "next-documents")
    pairs = with_edited_texts(docs, links)
    texts = pairs.select("doc", F.unhex(string_sha256(F.col("edited"))).alias("digest"), "text", "edited")
    prints = stored(weighted_fingerprints(texts, ["doc", "digest"], {"text": "own", "edited": "edited"}), "weighted-fingerprints")
    following = prints.select(F.col("doc").alias("next_doc"), F.col("own").alias("following"))
    found = links.join(prints, "doc").join(following, "next_doc")
    return found.select(
        F.get("doc", F.lit(0)).alias("doc_id"),
        "n_chars",
        F.lower(F.hex("digest")).alias("edited_sha256"),
        hex_fingerprint("own").alias("fingerprint"),
        hex_fingerprint("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
