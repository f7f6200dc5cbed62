"""Secret scan with corpus-wide ownership.

Three fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Looser candidates, long strings that mix capitals, small
letters and digits, are common in texts and mostly harmless: sample keys of
manuals and well-known constants are copied from place to place. So the hash of
every found string is counted over the corpus: in how many repositories
(documents) and by how many owners (sources) does it occur? A copied example is
in several documents of several owners, or in so many documents that even one owner
would hardly spread a credential of its own like that. All else looks live.
Live-looking candidates are reported as secrets besides the fixed patterns' finds,
and every find carries its verdict.

Everything is DataFrame operations. Positions are code points from 0, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import BROADCAST_IDS, ROW_KEY, keyed_rows
from quire.session import checkpoint_root

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with one start are listed: pattern, group that holds the secret, its least length.
KINDS = {"assign": (ASSIGN, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}
#: Candidates without a telling context.
LOOSE = ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20)
#: A string with more owners and in more documents than this is a copied example.
MOST_OWNERS, MOST_DOCUMENTS = 2, 3
#: So is one in more documents than this, however few owners they have.
MOST_OF_ANY_OWNER = 20
#: Matches of a text that are walked through at a time.
BLOCK = 128
SPAN = "struct<start:int,order:int,end:int,kind:string,value:bigint>"


def spans(text: str, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern in a text column whose ``group`` has ``least`` characters, as an array of SPAN.

    The text between the matches and the matches themselves alternate, so their
    summed lengths are the positions.
    """
    column, regex = F.col(text), F.lit(pattern)
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    # The part after the last match has no counterpart: its size is null.
    places = F.zip_with(
        F.zip_with(F.split(column, pattern, -1), F.regexp_extract_all(column, regex, F.lit(0)),
                   lambda gap, match: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("size"))),
        F.regexp_extract_all(column, regex, F.lit(group)),
        lambda place, value: F.struct(place["gap"].alias("gap"), place["size"].alias("size"), value.alias("value")))

    def walk(block: Column, before: Column) -> Column:
        """The spans of successive places, the first of which begins at ``before``."""
        return F.reduce(block, F.struct(before.alias("at"), none.alias("found")), lambda state, x: F.struct(
            (state["at"] + x["gap"] + x["size"]).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(state["found"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"), F.lit(order).alias("order"),
                (state["at"] + x["gap"] + x["size"]).alias("end"), F.lit(kind).alias("kind"),
                F.xxhash64(x["value"]).alias("value"))))).otherwise(state["found"]).alias("found")))["found"]

    def size(block: Column) -> Column:
        return F.reduce(block, F.lit(0), lambda sum_, x: sum_ + x["gap"] + x["size"])

    def in_blocks(blocks: Column) -> Column:
        """Each step copies what a walk has found so far, so long lists are walked in blocks, from the sums before them."""
        before = F.reduce(blocks, F.array(F.lit(0)), lambda sums, block: F.concat(sums, F.array(F.element_at(sums, -1) + size(block))))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), walk))

    # An array of one and its only element: what is in it is computed once and then has a name.
    blocks = F.transform(F.array(places), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda first: F.slice(all_, first, F.lit(BLOCK))))
    return F.when(column.rlike(pattern), F.transform(blocks, in_blocks)[0]).otherwise(none)


def joined(found: str) -> str:
    """SQL for the spans of an array as kind:start:end, joined by commas."""
    return f"array_join(transform({found}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def judged_secrets(docs: DataFrame, most_owners: int, most_documents: int, most_of_any_owner: int) -> DataFrame:
    """A row per document (doc_id, text, source): doc_id, fixed and live (arrays of SPAN by start) and n_copied.

    The rows' keys are passed on where there are any.

    fixed: what the fixed patterns find; live: every find that isn't a copied example.
    Rows with the same doc_id and text are one document; each without a doc_id is its own.
    """
    checkpoint_root(docs.sparkSession)
    kinds = [(kind, *rest) for kind, rest in KINDS.items()] + [LOOSE]
    names = [name for name in ("doc_id", ROW_KEY) if name in docs.columns]
    scanned = (docs.select(*names, F.coalesce("source", F.lit("")).alias("_owner"),
                           F.coalesce("text", F.lit("")).alias("_text"))
               .select(*names, "_owner", F.xxhash64("doc_id", "_text").alias("_document"),
                       *(spans("_text", i, *kind).alias(f"_{i}") for i, kind in enumerate(kinds)))
               .select(F.monotonically_increasing_id().alias("_row"), *names, "_owner", "_document",
                       F.array_sort(F.concat("_0", "_1", "_2")).alias("fixed"), F.col("_3").alias("loose")).checkpoint())
    document = F.when(F.col("doc_id").isNull(), F.col("_row")).otherwise(F.col("_document"))
    finds = scanned.select("_row", "_owner", document.alias("_document"), F.explode(F.concat("fixed", "loose")).alias("_span"))
    finds = finds.withColumn("_value", F.col("_span.value"))
    # Documents are counted for each string and owner before owners are, so a string that is everywhere stays small.
    copied = (finds.select("_value", "_owner", "_document").distinct()
              .groupBy("_value", "_owner").agg(F.count("*").alias("_documents"))
              .groupBy("_value").agg(F.count("*").alias("_owners"), F.sum("_documents").alias("_documents"))
              .where(((F.col("_owners") > most_owners) & (F.col("_documents") > most_documents))
                     | (F.col("_documents") > most_of_any_owner))
              .select("_value", F.lit(True).alias("_copied")))
    judged = (finds.join(copied, "_value", "left").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.when(F.col("_copied").isNull(), F.col("_span")))).alias("live"),
        F.count("_copied").alias("n_copied")))
    return scanned.join(judged, "_row", "left").select(
        *names, "fixed", F.coalesce("live", F.expr(f"CAST(array() AS array<{SPAN}>)")).alias("live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def find_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, most_documents: int = MOST_DOCUMENTS,
                 most_of_any_owner: int = MOST_OF_ANY_OWNER) -> DataFrame:
    """Secrets in documents (doc_id, text, source).

    Returns a row per document, repeated rows each their own: doc_id; n_assign,
    n_access, n_hex and base_sha256 for the fixed patterns; spans with the
    live-looking candidates as well; n_live and n_copied, how many of all finds
    look live and how many are widely copied. Null texts count as empty, a null
    source as one owner.
    """
    every = f"array_sort(concat(fixed, filter(live, x -> x.kind = '{LOOSE[0]}')))"
    return judged_secrets(docs, most_owners, most_documents, most_of_any_owner).select(
        "doc_id", *(F.expr(f"CAST(size(filter(fixed, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(joined("fixed")), 256).alias("base_sha256"), F.expr(joined(every)).alias("spans"),
        F.size("live").cast("long").alias("n_live"), "n_copied")


def mask_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS, mark: str = "<secret>",
                 most_documents: int = MOST_DOCUMENTS, most_of_any_owner: int = MOST_OF_ANY_OWNER) -> DataFrame:
    """``docs`` with every live-looking secret in their texts replaced by ``mark``; all rows and columns stay.

    Overlapping finds get one mark, and n_chars, where there is such a column,
    follows the text. Widely copied strings stay.
    """
    rows = keyed_rows(docs)
    found = (judged_secrets(rows, most_owners, most_documents, most_of_any_owner)
             .where(F.size("live") > 0).select(F.col(ROW_KEY).alias("_key"), F.col("live").alias("_live")).checkpoint())
    short = found.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    masked = F.reduce(
        F.reverse("_live"), F.struct(F.col("text").alias("text"), F.lit(2**31 - 1).alias("upto")),
        lambda state, x: F.struct(
            F.concat(F.substr(state["text"], F.lit(1), x["start"]),
                     F.when(x["end"] < state["upto"], F.lit(mark)).otherwise(""),
                     F.substr(state["text"], F.least(x["end"], state["upto"]) + 1)).alias("text"),
            x["start"].alias("upto")))["text"]
    result = rows.join(F.broadcast(found) if short else found, F.col(ROW_KEY) == F.col("_key"), "left")
    result = result.withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(length))
    return result.select(docs.columns)


def document_secrets(spark, tables: str) -> DataFrame:
    """Secrets in every document, with how widely their strings are copied."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
