"""Sums over each member's neighbours, where two members are neighbours if they share a group.

A neighbour counts once regardless of how many groups are shared. For small groups, the pairs are enumerated and
deduplicated. A large group would produce quadratically many pairs, so its members are aggregated by cohort instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import multiset_hash
from tillwatch.operators.hot_joins import HotKeys
from tillwatch.operators.joins import lookup_join, anti_join
from tillwatch.sources.scratch import materialize

# Larger groups are aggregated by cohort. Both methods are exact; this only bounds the pairs per membership.
MAX_LISTED_GROUP = 16


class Neighbourhood:
    """The neighbour relation defined by ``memberships``, which must be distinct, non-null (group, member) pairs."""

    def __init__(self, memberships: DataFrame):
        memberships = memberships.toDF("group", "member")
        groups = memberships.groupBy("group").agg(
            F.count("*").alias("size"), F.min("member").alias("first_member")
        )
        self._shared = materialize(
            lookup_join(memberships, groups.filter("size > 1"), "group", "inner")
        )
        is_large = F.col("size") > MAX_LISTED_GROUP
        self._crowds = (
            None
            if self._shared.filter(is_large).isEmpty()
            else _LargeGroups(self._shared.filter(is_large))
        )
        small_groups = self._shared.filter(~is_large).select("group", "member")
        pairs = (
            small_groups.join(small_groups.toDF("group", "met_member"), "group")
            .drop("group")
            .distinct()
        )
        pairs = pairs.filter("member <> met_member")
        self._partners = materialize(
            self._crowds.not_covering(pairs) if self._crowds else pairs
        )

    @property
    def has_crowds(self) -> bool:
        return self._crowds is not None

    def spanning_links(self) -> DataFrame:
        """Return one edge per membership, giving the same connected components as the full relation."""
        return self._shared.select("member", "first_member")

    def degrees(self) -> DataFrame:
        """Return each ``member`` that has neighbours, with its neighbour count as ``degree``."""
        ones = self._shared.select("member").distinct().withColumn("value", F.lit(1))
        return self.sums(ones).withColumnRenamed("total", "degree")

    def sums(self, values: DataFrame) -> DataFrame:
        """Given (member, value) rows, return each ``member`` with the sum of its neighbours' values as ``total``."""
        pair_values = lookup_join(
            self._partners, values.toDF("met_member", "value"), "met_member", "inner"
        )
        terms = pair_values.select("member", "value")
        if self._crowds:
            terms = terms.union(self._crowds.sums(values.toDF("member", "value")))
        return terms.groupBy("member").agg(F.sum("value").alias("total"))


class _LargeGroups:
    """Neighbour sums for large groups. Members of exactly the same large groups form a cohort and share one sum.

    That sum is the total of the cohort's largest group, its ``home``, plus the totals of neighbouring cohorts outside
    that group. A group is therefore never expanded into pairs of the cohorts whose home it is, however many there are.
    """

    def __init__(self, memberships: DataFrame):
        home = F.max(F.struct("size", "group"))["group"].alias("home")
        self._cohorts = materialize(
            memberships.groupBy("member").agg(
                multiset_hash("group").alias("cohort"), home
            )
        )
        cohort_groups = (
            lookup_join(memberships, self._cohorts, "member")
            .select("group", "cohort", "home")
            .distinct()
        )
        self._attendance = materialize(cohort_groups)
        self._met_away = materialize(self._meetings_away())

    def not_covering(self, pairs: DataFrame) -> DataFrame:
        """Return the member pairs that do not share a large group."""
        pairs = lookup_join(pairs, self._cohorts, "member")
        pairs = lookup_join(
            pairs,
            self._cohorts.drop("home").toDF("met_member", "met_cohort"),
            "met_member",
        )
        uncovered_pairs = anti_join(
            self._not_at_home(pairs), self._met_away, ["cohort", "met_cohort"]
        )
        return uncovered_pairs.select("member", "met_member")

    def sums(self, values: DataFrame) -> DataFrame:
        """Return each member of a large group with the sum of the values of all other members of its large groups."""
        members = self._cohorts.join(values, "member")
        cohort_sums = members.groupBy("cohort").agg(F.sum("value").alias("value"))
        group_sums = (
            lookup_join(self._attendance, cohort_sums, "cohort")
            .groupBy("group")
            .agg(F.sum("value"))
        )
        external_sums = lookup_join(
            self._met_away, cohort_sums.toDF("met_cohort", "value"), "met_cohort"
        )
        members = lookup_join(members, group_sums.toDF("home", "at_home"), "home")
        members = lookup_join(
            members,
            external_sums.groupBy("cohort").agg(F.sum("value").alias("away")),
            "cohort",
        )
        return members.selectExpr("member", "at_home + coalesce(away, 0) - value")

    def _meetings_away(self) -> DataFrame:
        """Pair each ``cohort`` with every ``met_cohort`` that shares a large group with it but is not in its home.

        The cohorts outside the home group are computed once per (group, home) pair rather than once per cohort.
        """
        non_home = self._attendance.filter("group <> home")
        group_cohorts = self._attendance.selectExpr("group", "cohort AS met_cohort")
        external = self._not_at_home(
            _skew_join(
                "group", non_home.select("group", "home").distinct(), group_cohorts
            )
        )
        key = F.to_json(F.struct("group", "home")).alias("visit")
        pairs = _skew_join(
            "visit",
            non_home.select(key, "cohort"),
            materialize(external.select(key, "met_cohort")),
        )
        return pairs.drop("visit").distinct()

    def _not_at_home(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``met_cohort`` is not in the ``home`` group."""
        group_cohorts = self._attendance.selectExpr(
            "group AS home", "cohort AS met_cohort"
        )
        return anti_join(rows, group_cohorts, ["home", "met_cohort"])


def _skew_join(key: str, one: DataFrame, other: DataFrame) -> DataFrame:
    sides = {"one": one, "other": other}
    return HotKeys.among(key, **sides).join(sides, inner=["other"])
