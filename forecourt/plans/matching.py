"""Match names and codes that are nearly, but not exactly, the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.functions.text import normal_name
from forecourt.sources.tables import read_bronze, read_gold_dimension, read_staging


#: Long names are compared in groups of about this many pieces.
_GROUP = 24


def _pieces(text: Column) -> Column:
    """The distinct substrings of three characters; a shorter text is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def _triples(pieces: Column) -> Column:
    """A hash of every three items of an array, in their order."""

    def after(items: Column, i: Column) -> Column:
        return F.slice(items, i + 2, F.size(items))

    def pairs(a: Column, rest: Column) -> Column:
        return F.flatten(F.transform(rest, lambda b, j: F.transform(after(rest, j), lambda c: F.xxhash64(a, b, c))))

    return F.flatten(F.transform(pieces, lambda a, i: pairs(a, after(pieces, i))))


def _parts(names: DataFrame, tenths: int) -> DataFrame:
    """``id, level, part, n, bits, p``: the pieces of each name dealt into ``level`` parts by hash, the rarest first.

    Levels are powers of two. A name takes those from the smallest name it can
    match up to its own size, so two names that match have a level in common.
    """

    def power(n: Column) -> Column:
        return F.greatest(F.ceil(F.log2(n / _GROUP)), F.lit(0)).cast("int")

    powers = F.sequence(power(F.ceil(F.col("n") * tenths / 10)), power(F.col("n")))
    levels = F.transform(powers, lambda x: F.pow(F.lit(2), x).cast("int"))
    sets = names.select("id", _pieces(F.col("name")).alias("pieces"))
    each = sets.select("id", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = each.groupBy("piece").agg(F.count("*").alias("used"))
    dealt = each.join(rarity.hint("shuffle_hash"), "piece").withColumn("level", F.explode(levels)).withColumn("hash", F.xxhash64("piece"))
    part = F.pmod(F.shiftright("hash", 8), "level").cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("hash", F.lit(64)).cast("int"))
    dealt = dealt.select("id", "level", part.alias("part"), bit.alias("bit"), "used", "piece")
    # All tasks share the names evenly: few bytes here become many rows below.
    dealt = dealt.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    parts = dealt.groupBy("id", "level", "part").agg(F.count("*").cast("int").alias("n"), F.bit_xor("bit").alias("bits"), F.array_sort(F.collect_list(F.struct("used", "piece"))).alias("p"))
    return parts.withColumn("p", F.col("p")["piece"])


def names_to_compare(names: DataFrame, tenths: int) -> DataFrame:
    """``id_a, id_b``: the few pairs of ``id, name`` that may overlap by ``tenths`` / 10, once each.

    If the pieces of two such names are dealt into parts, they overlap as much
    in one part at least. There they share three of their rarest pieces: of n
    pieces that must share s, three of the first n - s + 3. Only names that
    meet in such a triple are compared, by 64 bits: each piece that just one of
    them has changes one bit at most. How many triples a name has depends on
    its length, not on how many names there are.
    """
    parts = _parts(names, tenths).checkpoint()

    def meeting(side: str, shared: Column) -> DataFrame:
        # Two blanks at the end stand for pieces that all share, for names with fewer than three.
        first = F.slice(F.concat("p", F.array(F.lit(""), F.lit(""))), F.lit(1), F.col("n") - F.ceil(shared).cast("int") + 3)
        triple = F.explode(_triples(first)).alias("triple")
        return parts.select("level", "part", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "bits")], triple)

    smaller = meeting("a", F.col("n") * 2 * tenths / (10 + tenths))
    larger = meeting("b", F.col("n") * tenths / 10)
    apart = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    close = apart * (10 + tenths) <= (F.col("n_a") + F.col("n_b")) * (10 - tenths)
    sizes = (F.col("n_a") <= F.col("n_b")) & (F.col("n_a") * 10 >= F.col("n_b") * tenths)
    # Each name has many triples, so neither side is small enough to be sent whole to every worker.
    met = smaller.hint("merge").join(larger, ["triple", "level", "part"]).where((F.col("id_a") != F.col("id_b")) & sizes & close)
    return met.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()


def similar_names(names: DataFrame, tenths: int = 7) -> DataFrame:
    """Pairs of different ``name`` whose three-character pieces overlap by ``tenths`` / 10 or more.

    ``name_a, name_b, similarity``: the pieces shared, of all pieces in either.
    """
    checkpoint_dir(names.sparkSession)
    names = names.select("name").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    met = names_to_compare(names, tenths)
    for s in "ab":
        met = met.join(names.select(F.col("id").alias(f"id_{s}"), F.col("name").alias(f"name_{s}")), f"id_{s}")
    met = met.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"))
    met = met.select("*", *[_pieces(F.col(f"name_{s}")).alias(f"pieces_{s}") for s in "ab"])
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    either = F.size("pieces_a") + F.size("pieces_b") - F.col("shared")
    return met.withColumn("shared", shared).where(F.col("shared") * 10 >= either * tenths).select("name_a", "name_b", (F.col("shared") / either).alias("similarity"))


def misspelt_dealer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer names in bronze that are nearly the same, with their sales and whether one dealer carries both."""
    checkpoint_dir(spark)
    used = read_bronze(spark, tables_dir).groupBy("DealerName", "Dealer_ID").agg(F.count("*").alias("n"))
    forms = used.select(normal_name("DealerName").alias("name"), "Dealer_ID", "n").where("name != ''").checkpoint()
    pairs = similar_names(forms).checkpoint()

    ids = forms.where(F.col("Dealer_ID").isNotNull()).select("name", "Dealer_ID").distinct()
    both = (
        pairs.join(ids.withColumnRenamed("name", "name_a"), "name_a")
        .join(ids.withColumnRenamed("name", "name_b"), ["name_b", "Dealer_ID"])
        .select("name_a", "name_b", F.lit(True).alias("same"))
        .distinct()
    )
    sales = forms.groupBy("name").agg(F.sum("n").alias("sales"))
    for s in "ab":
        pairs = pairs.join(sales.withColumnsRenamed({"name": f"name_{s}", "sales": f"sales_{s}"}), f"name_{s}")
    found = pairs.join(both, ["name_a", "name_b"], "left")
    return found.select("name_a", "name_b", "similarity", "sales_a", "sales_b", F.coalesce("same", F.lit(False)).alias("same_dealer"))


def category_of_codes(codes: DataFrame, categories: DataFrame) -> DataFrame:
    """``codes`` with the longest known ``model_category`` that each ``Model_ID`` starts with, case and outer blanks aside.

    A code meets the categories through its own beginnings, so the join is one
    of equal keys. Equally long ones go by binary order; a code that fits none gets NULL.
    """
    code = F.lower(F.trim("Model_ID"))
    lengths = F.sequence(F.lit(0), F.char_length(code))
    beginnings = F.transform(lengths, lambda n: F.substring(code, F.lit(1), n))
    starts = codes.select("Model_ID").distinct().select("Model_ID", F.explode(beginnings).alias("start"))
    known = categories.select("model_category").distinct().withColumn("start", F.lower("model_category"))
    best = F.min(F.struct(-F.char_length("model_category"), "model_category"))["model_category"]
    return codes.join(starts.join(known, "start").groupBy("Model_ID").agg(best.alias("model_category")), "Model_ID", "left")


def hyphenless_model_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known category of each staged model code that lacks the hyphen, with its number of sales."""
    codes = read_staging(spark, tables_dir).where(~F.col("Model_ID").contains("-")).groupBy("Model_ID").agg(F.count("*").alias("n_rows"))
    known = read_gold_dimension(spark, tables_dir, "model").where(F.col("Model_ID").contains("-") & (F.col("model_category") != ""))
    return category_of_codes(codes, known).select("Model_ID", "model_category", "n_rows")
