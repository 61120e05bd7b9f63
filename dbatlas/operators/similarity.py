"""Tables whose column-name sets are nearly the same, across the whole fleet.

An exact set-similarity join that compares only sets with nearly all of a part
in common. Two sets with Jaccard index at least ``t`` differ in at most ``d``
names, by their sizes. When all names are dealt by hash into more than ``d / 2``
parts, at least one part of the two sets differs by one name at most. So each set
is known by the hash of each of its parts, and found by those hashes and by those
of its parts with any one name left out. The work follows the number of columns
and of similar tables, however few different names the fleet uses. Candidates are
then scored exactly.

Identical sets are first folded into one representative, so clones cost one
candidate, and are expanded back into member pairs at the end.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.session import stored
from dbatlas.sources.snapshot import Catalog


def table_name_sets(cat: Catalog, min_names: int = 3) -> DataFrame:
    """(db_id, object_id, names, n): the distinct trimmed lower-case column names of each user table."""
    tables = cat.objects.filter(F.col("type") == "U").select("db_id", "object_id")
    return (
        cat.columns.join(tables, ["db_id", "object_id"], "left_semi")
        .groupBy("db_id", "object_id")
        .agg(F.array_sort(F.collect_set(F.lower(F.trim("name")))).alias("names"))
        .withColumn("n", F.size("names"))
        .filter(F.col("n") >= min_names)
    )


def _mixed(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda x, h: x.bitwiseXOR(h))


def set_parts(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """(set_id, band, part, hashes): the name hashes of each part of each set.

    Sizes of similar sets are in the same band or in neighbouring ones, so each set
    is dealt once as a member of its own band and once as one of the next.
    """
    width = -math.log(ratio) * (1 + 1e-9)
    band = F.floor(F.log("n") / F.lit(width)).cast("int")
    largest = F.ceil(F.exp((F.col("band") + 1) * F.lit(width)))
    differing = F.floor(2 * largest * F.lit(ratio.denominator - ratio.numerator) / F.lit(ratio.denominator + ratio.numerator))
    return (
        sets.select("set_id", F.transform("names", lambda name: F.xxhash64(name)).alias("_all"), F.explode(F.array(band, band + 1)).alias("band"))
        .withColumn("_parts", F.floor(differing / 2) + 1)
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("part"))
        .select("set_id", "band", "part", F.filter("_all", lambda h: F.pmod(h, F.col("_parts")) == F.col("part")).alias("hashes"))
    )


def candidate_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """(set_a, set_b), set_a < set_b: all pairs of different sets that can be similar enough, and few others."""
    # A smaller set falls below the threshold with a single name more or less.
    large = sets.filter(F.col("n") * F.lit(ratio.denominator - ratio.numerator) >= F.lit(ratio.numerator))
    parts = set_parts(large, ratio).withColumn("_whole", _mixed(F.col("hashes")))
    whole = parts.select("band", "part", F.col("_whole").alias("_key"), F.col("set_id").alias("_x"))
    less_one = F.transform("hashes", lambda h: F.col("_whole").bitwiseXOR(h))
    found_by = parts.select("band", "part", F.explode(F.concat(F.array("_whole"), less_one)).alias("_key"), F.col("set_id").alias("_y"))
    return (
        whole.join(found_by, ["band", "part", "_key"])
        .filter(F.col("_x") != F.col("_y"))
        .select(F.least("_x", "_y").alias("set_a"), F.greatest("_x", "_y").alias("set_b"))
        .distinct()
    )


def similar_table_schemas(cat: Catalog, threshold: float = 0.9) -> DataFrame:
    """Every pair of user tables (ordered by (db_id, object_id)) whose name sets have
    Jaccard index at least ``threshold``, with the exact index."""
    ratio = Fraction(threshold).limit_denominator(1000)
    num, den = ratio.numerator, ratio.denominator
    # Two independent hashes of the sorted list name a set; a clash of both is
    # practically impossible even over billions of sets.
    set_id = F.concat_ws(":", F.xxhash64("names").cast("string"), F.hash("names").cast("string"))
    members = stored(table_name_sets(cat).withColumn("set_id", set_id), "name-sets")
    ma = members.select(F.col("db_id").alias("db_id_a"), F.col("object_id").alias("object_id_a"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col("db_id").alias("db_id_b"), F.col("object_id").alias("object_id_b"), F.col("set_id").alias("set_b"))
    a_first = F.struct("db_id_a", "object_id_a") < F.struct("db_id_b", "object_id_b")
    same = (
        ma.join(mb, F.col("set_a") == F.col("set_b"))
        .filter(a_first)
        .select("db_id_a", "object_id_a", "db_id_b", "object_id_b", F.lit(1.0).alias("similarity"))
    )
    if ratio >= 1:
        return same

    full = members.select("set_id", "names", "n").dropDuplicates(["set_id"])
    scored = (
        candidate_pairs(full, ratio)
        .join(full.select(F.col("set_id").alias("set_a"), F.col("names").alias("_na"), F.col("n").alias("n_a")), "set_a")
        .join(full.select(F.col("set_id").alias("set_b"), F.col("names").alias("_nb"), F.col("n").alias("n_b")), "set_b")
        .withColumn("_inter", F.size(F.array_intersect("_na", "_nb")))
        .withColumn("similarity", F.col("_inter") / (F.col("n_a") + F.col("n_b") - F.col("_inter")))
        .filter(F.col("_inter") * F.lit(den) >= (F.col("n_a") + F.col("n_b") - F.col("_inter")) * F.lit(num))
        .select("set_a", "set_b", "similarity")
    )
    across = scored.join(ma, "set_a").join(mb, "set_b").select(
        F.when(a_first, F.col("db_id_a")).otherwise(F.col("db_id_b")).alias("db_id_a"),
        F.when(a_first, F.col("object_id_a")).otherwise(F.col("object_id_b")).alias("object_id_a"),
        F.when(a_first, F.col("db_id_b")).otherwise(F.col("db_id_a")).alias("db_id_b"),
        F.when(a_first, F.col("object_id_b")).otherwise(F.col("object_id_a")).alias("object_id_b"),
        F.col("similarity").cast("double"),
    )
    return across.unionByName(same)


# Brute-force statement of the result (DuckDB dialect), for tests on small data.
SIMILAR_TABLE_SCHEMAS_SQL = """
WITH s AS (SELECT c.db_id, c.object_id, list_sort(list(DISTINCT lower(trim(c.name)))) AS names
           FROM cat_columns c SEMI JOIN cat_objects o ON o.db_id = c.db_id AND o.object_id = c.object_id AND o.type = 'U'
           GROUP BY c.db_id, c.object_id HAVING count(DISTINCT lower(trim(c.name))) >= 3),
p AS (SELECT a.db_id AS db_id_a, a.object_id AS object_id_a, b.db_id AS db_id_b, b.object_id AS object_id_b,
             len(list_intersect(a.names, b.names)) AS i, len(a.names) + len(b.names) - len(list_intersect(a.names, b.names)) AS u
      FROM s a JOIN s b ON (a.db_id, a.object_id) < (b.db_id, b.object_id))
SELECT db_id_a, object_id_a, db_id_b, object_id_b, CAST(i AS DOUBLE) / u AS similarity FROM p WHERE i * 10 >= u * 9
"""
