"""Document fingerprints by winnowing, in DataFrame operations only.

Every run of ``GRAM`` words is hashed. Of each window of ``WINDOW`` such
hashes the smallest is kept, the rightmost if tied, with its position. Texts
that share ``GRAM + WINDOW - 1`` words in a row therefore share a hash.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import read_table

GRAM = 5
WINDOW = 4  # a power of two
POSITION_BITS = 24
BUCKET_ROWS = 2_000


def word_hashes(text: Column) -> Column:
    """One hash per word; no word gives the hash of the empty word."""
    return F.transform(F.split(F.trim(text), r"\s+"), lambda w: F.xxhash64(w))


def gram_hashes(words: str) -> Column:
    """The hash of each run of GRAM words with its position; a shorter text is one run.

    The upper bits hold the hash, the lower ones the position counted down, so
    that the smaller of two values has the smaller hash or lies further right.
    ``words`` names a column of word hashes.
    """
    places = 1 << POSITION_BITS
    ends = F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM, F.lit(0)))

    def gram(i: Column) -> Column:
        run = F.xxhash64(*[F.get(F.col(words), i + j) for j in range(GRAM)])
        return F.shiftleft(F.shiftright(run, POSITION_BITS), POSITION_BITS) + (places - 1 - i % places)

    return F.transform(ends, gram)


def sliding_least(values: str, reach: int) -> Column:
    """The smaller of each value and the one ``reach`` further on; a list that is too short stays as it is."""
    col = F.col(values)
    shifted = F.slice(col, F.lit(reach + 1), F.greatest(F.size(col) - reach, F.lit(0)))
    paired = F.zip_with(F.slice(col, F.lit(1), F.greatest(F.size(col) - reach, F.lit(0))), shifted, lambda a, b: F.least(a, b))
    return F.when(F.size(col) > reach, paired).otherwise(F.array(F.array_min(col)))


def with_winnowed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the kept (hash, position) pairs of column ``text``, packed as in ``gram_hashes``."""
    step = f"_{name}"
    df = df.withColumn(step, word_hashes(F.col(text))).withColumn(step, gram_hashes(step))
    reach = 1
    while reach < WINDOW:
        df = df.withColumn(step, sliding_least(step, reach))
        reach *= 2
    return df.withColumn(name, F.array_distinct(F.col(step))).drop(step)


def hashes_of(kept: str) -> Column:
    return F.array_distinct(F.transform(F.col(kept), lambda v: F.shiftright(v, POSITION_BITS)))


def positions_of(kept: str) -> Column:
    """Word positions of the kept hashes, for texts of up to 2**24 words."""
    places = 1 << POSITION_BITS
    return F.transform(F.col(kept), lambda v: places - 1 - F.pmod(v, F.lit(places)))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two hash sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def as_text(hashes: str) -> Column:
    return F.array_join(F.transform(F.col(hashes), lambda v: F.hex(v)), ".")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Ranges of documents in descending id, each followed by a guest: the first document of the next range.

    Adds ``range`` and ``guest``. Within a range, ordered by guest and then by
    descending id, the row after each document is the next document; after the
    last of all comes the first. Texts are shuffled once.
    """
    count = docs.count()
    ranges = min(max(1, count // BUCKET_ROWS), 20_000)
    cuts = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100_000)).first()[0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        docs.withColumn("place", F.col("doc_id").cast("double"))
    ).drop("place")
    firsts = dealt.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("range"))  # a row per range
    hosts = firsts.withColumn(
        "host", F.coalesce(F.lag("range").over(order), F.min("range").over(Window.partitionBy(F.lit(0))))
    )
    guests = dealt.drop("range").join(F.broadcast(hosts.select("doc_id", "host")), "doc_id")
    return dealt.withColumn("guest", F.lit(0)).unionByName(
        guests.withColumnRenamed("host", "range").withColumn("guest", F.lit(1))
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edited text has its last half replaced by the beginning of the next
    document's text (in descending ``doc_id``; after the last comes the first).
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. NULL texts
    count as empty; all texts without words share one fingerprint. Of repeated
    ids each row gets a result, in the order of their texts. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (0 to 1), and the word positions of the kept hashes.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), "text")
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = with_winnowed(with_next_document(texts), "text", "kept")
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("next_kept", F.lead("kept").over(order))
    rows = rows.withColumn("hashes", hashes_of("kept")).withColumn("next_hashes", hashes_of("next_kept"))
    rows = rows.where(F.col("guest") == 0).withColumn(
        "edited",
        F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)),
    )
    rows = with_winnowed(rows, "edited", "edited_kept").withColumn("edited_hashes", hashes_of("edited_kept"))
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("hashes").alias("fingerprint"), as_text("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"), likeness("hashes", "next_hashes").alias("near_next"),
        positions_of("kept").alias("positions"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(read_table(spark, tables, "documents"))
