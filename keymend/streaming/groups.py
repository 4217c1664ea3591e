"""Incrementally maintain nested group memberships as directory entries arrive in any order.

The input is append-only, so memberships are never removed. Each batch resolves new direct
memberships and adds the transitive ones they imply, without recomputing existing memberships.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if, lower

from keymend.concurrency import run_concurrently
from keymend.operators.joins import fan_out_join, force_shuffle_join, skew_join
from keymend.operators.reachability import transitive_closure
from keymend.plans.directory.entries import is_group, is_user
from keymend.plans.groups.membership import explode_members
from keymend.sources.stored_table import StoredTable
from keymend.sources.workspace import materialize
from keymend.streaming.runner import RunningStream, Target, process_batches


class MembershipTables:
    """State tables for the group membership stream.

    ``memberships`` is the result. ``waiting`` holds members referenced before their entries arrived.
    ``reach`` is the transitive closure, pairing each group with itself and all of its ancestors.
    """

    def __init__(self, spark: SparkSession, target: Target):
        def create_table(name: str, schema: str, lookup_by: str) -> StoredTable:
            return StoredTable(spark, target.path(name), schema, lookup_by=lookup_by)

        self.entries = create_table(
            "entries",
            "member_dn string, is_user boolean, is_group boolean",
            "member_dn",
        )
        self.waiting = create_table(
            "waiting", "member_dn string, group_dn string", "member_dn"
        )
        self.reach = create_table(
            "reach", "group_dn string, reached_dn string", "group_dn"
        )
        self.memberships = create_table(
            "memberships", "user_dn string, group_dn string, direct boolean", "group_dn"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of entries. Reads the state from before the batch, so it is safe to replay."""
        new_entries_df = batch_df.select(
            lower("dn").alias("member_dn"),
            is_user().alias("is_user"),
            is_group().alias("is_group"),
        )
        members_df = explode_members(batch_df)
        known_df = self.entries.read(
            batch_id, matching=members_df.select("member_dn")
        ).union(new_entries_df)
        pending_df = self.waiting.read(
            batch_id, matching=new_entries_df.select("member_dn")
        )
        edges_df = materialize(
            skew_join(members_df, known_df, "member_dn", "left").unionByName(
                skew_join(pending_df, new_entries_df, "member_dn")
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.entries.apply(batch_id, new_entries_df),
            lambda: self.waiting.apply(batch_id, edges_df.filter("is_user IS NULL")),
            lambda: self.reach.apply(
                batch_id, self._new_reach(new_entries_df, edges_df, batch_id)
            ),
        )
        self.memberships.apply(batch_id, self._new_memberships(edges_df, batch_id))

    def counts(self) -> DataFrame:
        """Return the number of direct and effective groups for each user."""
        users_df = (
            self.entries.read().filter("is_user").selectExpr("member_dn AS user_dn")
        )
        return (
            self.memberships.read()
            .unionByName(users_df, allowMissingColumns=True)
            .groupBy("user_dn")
            .agg(
                count_if("direct").alias("direct_groups"),
                count("direct").alias("effective_groups"),
            )
        )

    def _new_reach(
        self, new_entries_df: DataFrame, edges_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the group pairs that this batch adds to the transitive closure.

        A new path is an existing path followed by one or more new edges, each of which continues
        along an existing path.
        """
        self_pairs_df = new_entries_df.filter("is_group").select(
            "member_dn", "member_dn"
        )
        existing_df = force_shuffle_join(self.reach.read(batch_id).union(self_pairs_df))
        extended_edges_df = fan_out_join(
            edges_df.filter("is_group"), existing_df, "group_dn"
        )
        closure_df = transitive_closure(
            extended_edges_df.selectExpr("member_dn AS src", "reached_dn AS dst")
        )
        paths_df = fan_out_join(existing_df.toDF("group_dn", "src"), closure_df, "src")
        candidates_df = paths_df.selectExpr("group_dn", "dst AS reached_dn").distinct()
        return candidates_df.join(existing_df, existing_df.columns, "left_anti").union(
            self_pairs_df
        )

    def _new_memberships(self, edges_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the user memberships added by this batch.

        New members get their group and all its ancestors; existing members get only its new ancestors.
        """
        user_edges_df = edges_df.filter("is_user")
        new_reach_df = force_shuffle_join(self.reach.upserted_by(batch_id))
        reach_df = force_shuffle_join(
            self.reach.read(matching=user_edges_df.select("group_dn"))
        )
        new_member_paths_df = fan_out_join(
            user_edges_df, reach_df, "group_dn"
        ).selectExpr(
            "member_dn AS user_dn", "reached_dn", "group_dn = reached_dn AS direct"
        )
        members_df = self.memberships.read(
            batch_id, matching=new_reach_df.select("group_dn")
        ).filter("direct")
        inherited_df = fan_out_join(members_df, new_reach_df, "group_dn").selectExpr(
            "user_dn", "reached_dn", "false"
        )
        key_columns = ["user_dn", "group_dn"]
        paths_df = new_member_paths_df.union(inherited_df).toDF(*key_columns, "direct")
        candidates_df = paths_df.groupBy(key_columns).agg(
            bool_or("direct").alias("direct")
        )
        affected_groups_df = reach_df.union(new_reach_df).selectExpr(
            "reached_dn AS group_dn"
        )
        return candidates_df.join(
            self.memberships.read(batch_id, matching=affected_groups_df),
            key_columns,
            "left_anti",
        )


def maintain_memberships(entries_df: DataFrame, target: Target) -> RunningStream:
    """Maintain direct and nested group memberships. The result contains the counts per user."""
    tables = MembershipTables(entries_df.sparkSession, target)
    input_df = entries_df.select("dn", "object_class", "members")
    query = target.start(entries_df.sparkSession, process_batches(input_df, tables.add))
    return RunningStream(query, tables.counts)
