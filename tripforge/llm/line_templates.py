"""Drop recurring lines by their template: a log-parsing tree of fixed depth in DataFrame operations.

A line goes down the tree by its number of words and its leading words to a leaf. Fields that
vary by nature (numbers, dates, addresses) are replaced by a mark beforehand. In a leaf, a word that
many texts have in the same place belongs to a template, and all others are fields. Lines with the
same template words form one template, so a leaf can hold any number of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import saved

MIN_DOCUMENTS = 10      # a template that so many different texts hold is boilerplate
DEPTH = 2               # leading words that choose the leaf
SIMILAR = 0.75          # share of a line's words that its template must fix; other lines stand for themselves

# Words that are a field: anything with a digit or an at sign, and web addresses.
FIELD = r"(?<![^ \t-\r])(?:[^ \t-\r0-9@]*+[0-9@]|[a-zA-Z]++://)[^ \t-\r]*+"
HOLDS_FIELD = "[0-9@]|://"      # few lines do, and only these need the costly search for fields


def line_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every line that is not blank: ``text_hash``, ``at`` (its place), ``line`` with marked fields, its ``key`` and its ``leaf``.

    Identical texts give the same rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line")).filter(F.trim("line") != "")
    marked = F.when(F.col("line").rlike(HOLDS_FIELD), F.regexp_replace("line", FIELD, "<*>")).otherwise(F.col("line"))
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.withColumn("line", marked).select(
        "text_hash", "at", F.xxhash64("line").alias("key"), F.xxhash64(spaces, F.substring_index("line", " ", DEPTH)).alias("leaf"), "line")


def template_shapes(lines: DataFrame) -> DataFrame:
    """The template of each ``key`` of ``lines``: ``key``, ``shape`` and ``documents``, the different texts that hold the key."""
    keys = lines.select("key", "leaf", "text_hash").distinct().groupBy("key", "leaf").agg(F.count("*").alias("documents"))
    keys = saved(keys, "line-keys")
    # A leaf needs several wordings in enough texts before any of them can be generalised.
    busy = keys.groupBy("leaf").agg(F.sum("documents").alias("total"), F.count("*").alias("wordings")).filter((F.col("total") >= MIN_DOCUMENTS) & (F.col("wordings") > 1))
    candidates = keys.join(busy.select("leaf"), "leaf")
    worded = lines.select("key", "line").join(candidates, "key").groupBy("key", "leaf", "documents").agg(F.any_value("line").alias("line"))
    words = saved(worded.select("key", "leaf", "documents", F.posexplode(F.split("line", " ")).alias("place", "word"))
                  .withColumn("word", F.xxhash64("word")), "line-words")
    fixed = words.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("total")).filter(F.col("total") >= MIN_DOCUMENTS)
    marked = words.join(fixed.drop("total").withColumn("fixed", F.lit(True)), ["leaf", "place", "word"], "left")
    held = F.when(F.col("fixed"), F.xxhash64("place", "word").cast("decimal(20,0)"))
    templates = (marked.groupBy("key", "leaf").agg(F.count("*").alias("n"), F.count("fixed").alias("n_fixed"), F.sum(held).alias("held"))
                 .filter(F.col("n_fixed") >= SIMILAR * F.col("n")).select("key", F.xxhash64("leaf", "n_fixed", "held").alias("shape")))
    return keys.join(templates, "key", "left").select("key", F.coalesce("shape", "key").alias("shape"), "documents")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line whose template at least ``MIN_DOCUMENTS`` different texts hold.

    One row per document: ``doc_id``, ``text`` (the lines left), ``n_lines`` and
    ``n_dropped``. Blank lines stay. Null texts count as empty. Repeated rows and documents
    with identical texts count once and lose the same lines. A text that holds two
    wordings of a template counts for both.
    """
    lines = saved(line_keys(docs, text_col), "lines")
    shapes = saved(template_shapes(lines), "line-shapes")
    often = shapes.groupBy("shape").agg(F.sum("documents").alias("total")).filter(F.col("total") >= MIN_DOCUMENTS)
    recurring = shapes.join(often, "shape").select("key")
    dropped = lines.select("text_hash", "at", "key").join(recurring, "key").groupBy("text_hash").agg(F.collect_set("at").alias("dropped"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.filter("lines", lambda line, at: ~F.array_contains(gone, at))
    return rows.join(dropped, "text_hash", "left").select(
        "doc_id", F.array_join(left, "\n").alias("text"), F.size("lines").alias("n_lines"), F.size(gone).alias("n_dropped"))
