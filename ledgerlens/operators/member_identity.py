"""Members under several ids: links the ids of one person, so that counts and churn follow people.

Two things give a person a second id.  A *double registration*: the same
signup day, club and gender, and a name that differs in one letter at most.
A *return*: somebody who left joins the same club again under the same name.

Scale notes: no two members are ever compared.  A name is spelled out with
each letter left out in turn, and members who share a spelling share a key,
so a link is an equal key and each key links its ids to the smallest of
them.  Keys are reduced by partial aggregation first; only those with
several ids are joined back.  The links that remain are as few as the
duplicates, and chains of them are followed on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.membership import members
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

# Words up to this length must agree letter by letter: initials and short names differ between relatives.
SHORT_WORD = 3

# A longer name is compared as it stands, without spellings.
LONGEST_NAME = 100

PLACE = ("club", "gender")


def _joined(words) -> "F.Column":
    return F.array_join(F.array_sort(words), " ")


def spellings(name: str) -> "F.Column":
    """The name, and the name without each single letter of its longer words; word order never counts."""
    words = F.split(name, " ")

    def without_letters(word, at):
        def without(i):
            shorter = F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word)))
            return _joined(F.transform(words, lambda other, k: F.when(k == at, shorter).otherwise(other)))

        long_word = (F.length(word) > SHORT_WORD) & (F.length(name) <= LONGEST_NAME)
        return F.when(long_word, F.transform(F.sequence(F.lit(1), F.length(word)), without)).otherwise(
            F.array().cast("array<string>")
        )

    return F.array_distinct(F.concat(F.array(_joined(words)), F.flatten(F.transform(words, without_letters))))


def stays(sheet: DataFrame) -> DataFrame:
    """Distinct stays: id, name in lower-case words, club, gender, first and last day (null: still a member)."""
    words = F.trim(F.regexp_replace(F.lower("full_name"), r"[^\p{L}\p{N}]+", " "))
    return (
        members(sheet)
        .select(
            F.trim("member_id").alias("member_id"),
            F.nullif(words, F.lit("")).alias("name"),
            F.col("home_location").alias("club"),
            F.coalesce("gender", F.lit("")).alias("gender"),
            F.col("signup_date").alias("joined"),
            F.greatest("churn_date", F.when(F.col("churn_date").isNotNull(), F.col("signup_date"))).alias("left"),
        )
        .distinct()
    )


def _links(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b): every id of a key that has several, with the key's smallest id."""
    shared = keyed.groupBy(*keys).agg(F.min("member_id").alias("b"), F.max("member_id").alias("top")).where("b < top")
    return keyed.join(shared, keys).where("member_id <> b").select(F.col("member_id").alias("a"), "b")


def double_registrations(entries: DataFrame) -> DataFrame:
    """Links between ids of one signup day, club and gender whose names share a spelling."""
    spelled = entries.select("member_id", "joined", *PLACE, F.explode(spellings("name")).alias("spelling"))
    return _links(spelled, ["spelling", "joined", *PLACE])


def returns(entries: DataFrame) -> DataFrame:
    """Links between ids of one name, club and gender whose stays follow one another.

    If any two stays overlap, several people share the name there, and it
    links nobody.  Names whose stays cannot fit between their first and last
    day are put aside by plain sums before any stays are sorted, so a name
    shared by very many members never reaches one task.
    """
    keys = ["called", *PLACE]
    named = entries.withColumn("called", _joined(F.split("name", " ")))
    times = named.select(*keys, "joined", "left").distinct()
    span = F.date_diff(F.max(F.coalesce("left", "joined")), F.min("joined"))
    fitting = (
        times.groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("left").isNull(), 1)).alias("open"),
            F.sum(F.date_diff(F.coalesce("left", "joined"), "joined")).alias("days"),
            span.alias("span"),
        )
        .where("n > 1 and open <= 1 and days <= span and n <= 2 * (span + 1)")
        .select(*keys)
    )
    in_order = Window.partitionBy(*keys).orderBy("joined", F.col("left").asc_nulls_last())
    follows = F.coalesce(F.lag("left").over(in_order) <= F.col("joined"), F.row_number().over(in_order) == 1)
    one_person = (
        times.join(fitting, keys, "left_semi")
        .withColumn("follows", follows)
        .groupBy(*keys)
        .agg(F.every("follows").alias("apart"))
        .where("apart")
        .select(*keys)
    )
    return _links(named.join(one_person, keys, "left_semi").select("member_id", *keys), keys)


def people(links: DataFrame) -> DataFrame:
    """(member_id, person_id): every linked id with the smallest id that its links reach."""
    links = materialize(links.union(links.select("b", "a")).distinct(), "member-links")
    person = links.groupBy(F.col("a").alias("member_id")).agg(F.least(F.min("b"), F.first("a")).alias("person_id"))
    person = materialize(person, "people")
    while True:
        nearby = links.join(person, links.b == person.member_id).select(F.col("a").alias("member_id"), "person_id")
        lower = nearby.union(person).groupBy("member_id").agg(F.min("person_id").alias("person_id"))
        lower = materialize(lower, "people")
        if lower.join(person, ["member_id", "person_id"], "left_anti").isEmpty():
            return lower
        person = lower


def member_duplicates(sheet: DataFrame) -> DataFrame:
    """One row per member id of everybody who has several.

    ``person_id`` is the smallest of a person's ids and ``ids`` their number;
    ``person_joined`` is the first day of the first stay and ``person_left``
    the last day of the last one, null while any stay goes on.  Rows without
    a member id, name, club or signup date link nobody.
    """
    entries = materialize(stays(sheet), "stays")
    usable = entries.dropna(subset=["name", "club", "joined"])
    person = people(double_registrations(usable).union(returns(usable)))
    of_person = entries.join(person, "member_id")
    total = of_person.groupBy("person_id").agg(
        F.count_distinct("member_id").alias("ids"),
        F.min("joined").alias("person_joined"),
        F.when(F.every(F.col("left").isNotNull()), F.max("left")).alias("person_left"),
    )
    return person.join(total, "person_id").select("member_id", "person_id", "ids", "person_joined", "person_left")


def member_duplicates_job(spark, root):
    return member_duplicates(load_table(spark, root, "member_sheet"))
