"""Salted join for skewed keys, such as a station shared by every sensor in a city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.session import materialize_lookup, task_count

MEMBERS_PER_SALT = 32


def fan_out(
    df: DataFrame, members: DataFrame, key: str, member_id_col: str
) -> DataFrame:
    """Join `df` to `members` on `key`, salting hot keys.

    Adaptive query execution sizes join partitions by their input, but here the output is large and
    skewed. Members of a hot key are therefore salted into buckets, the key's rows are replicated to
    each bucket, and the partition count is fixed. Other keys have one salt and are not replicated.
    """
    salt_counts = members.groupBy(key).agg(
        F.ceil(F.count("*") / MEMBERS_PER_SALT).alias("salts")
    )
    salt_counts = materialize_lookup(salt_counts)
    salted_members = members.join(salt_counts, key).withColumn(
        "salt", F.pmod(F.xxhash64(member_id_col), "salts")
    )
    replicated = df.join(salt_counts, key).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    replicated = replicated.drop("salts").repartition(
        task_count(df.sparkSession), key, "salt"
    )
    return replicated.join(salted_members.drop("salts"), [key, "salt"]).drop("salt")
