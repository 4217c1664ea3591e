"""Tests for the ML jobs: holdout accuracy, detection of injected errors and output invariants."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, when

from keymend.plans.addresses.expected_sql import WITH_KEYS
from keymend.plans.addresses.match_model import match_addresses
from keymend.plans.groups.expected_sql import WITH_MEMBERSHIPS
from keymend.plans.groups.recommendations import SHRINKAGE, recommend_groups
from keymend.plans.groups.roles import mine_roles
from keymend.plans.ledger.crosswalk import load_mapping
from keymend.plans.ledger.expected_sql import WITH_MAPPING
from keymend.plans.ledger.miscoding import rank_crosswalk_entries
from keymend.plans.ledger.queries import crosswalk_suggestions, ledger_miscoding_review
from keymend.plans.ledger.suggestions import suggest_targets
from keymend.sources.tables import read_extract, read_extracts
from tests.support import row_multiset, run_sql


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def direct_groups(folder):
    groups_by_user = defaultdict(set)
    membership_sql = (
        f"{WITH_MEMBERSHIPS} SELECT member, grp FROM user_closure WHERE depth = 1"
    )
    for user, group in row_multiset(run_sql(folder, membership_sql)):
        groups_by_user[user].add(group)
    return groups_by_user


def test_address_match_predictions_and_holdout_accuracy(spark, folder):
    civic, gis = read_extracts(spark, folder, "civic_addresses", "gis_addresses")
    result = match_addresses(civic, gis)
    predictions = {row.address_id: row for row in result.predictions.collect()}
    assert len(predictions) == result.predictions.count() == civic.count()
    for row in predictions.values():
        assert row.score is None if row.object_id is None else 0 <= row.score <= 1

    holdout_sql = f"""{WITH_KEYS}
        SELECT address_id, verified_object_id, (SELECT min(object_id) FROM gis WHERE k = civic.k)
        FROM civic WHERE address_id % 5 = 0 AND verified_object_id IN (SELECT object_id FROM gis)"""
    ground_truth = row_multiset(run_sql(folder, holdout_sql))
    assert {key for key, row in predictions.items() if row.held_out} == {
        row[0] for row in ground_truth
    }
    assert result.model_misses == sum(
        predictions[key].object_id != label for key, label, _ in ground_truth
    )
    assert result.exact_misses == sum(
        exact_match != label for _, label, exact_match in ground_truth
    )
    if len(ground_truth) >= 100:
        assert result.model_misses <= result.exact_misses / 4


def test_address_matches_are_independent_of_holdout_labels_and_row_order(
    spark, odd_folder
):
    civic, gis = read_extracts(spark, odd_folder, "civic_addresses", "gis_addresses")
    altered_labels = expr("if(address_id % 5 = 0, 1, verified_object_id)")
    relabelled = civic.withColumn("verified_object_id", altered_labels)
    baseline = match_addresses(civic, gis)
    result = match_addresses(relabelled.repartition(3), gis)
    assert baseline.weights == result.weights
    assert row_multiset(baseline.predictions.drop("held_out")) == row_multiset(
        result.predictions.drop("held_out")
    )


def test_matches_addresses_without_training_labels(table):
    gis = table(
        "gis_addresses", [(1, "", "12 Éa Road"), (2, "", "14 Ea Road"), (3, "", " ")]
    )
    civic_rows = [
        (1, "12", None, "EA RD"),
        (2, "14", "", "EA RAOD"),
        (3, "13", "", "EA ROAD"),
        (4, "", " ", ""),
    ]
    matches = match_addresses(
        table("civic_addresses", [*civic_rows, (5,)]), gis
    ).predictions
    assert dict(matches.select("address_id", "object_id").dropna().collect()) == {
        1: 1,
        2: 2,
    }


def test_stored_link_breaks_tie_between_duplicate_gis_addresses(table):
    gis = table(
        "gis_addresses",
        [(1, "", "12 Ea Road"), (2, "", "12 Ea Road"), (3, "", "99 Far Lane")],
    )
    civic_rows = [
        (key, "12", "", "EA RAOD", link) for key, link in enumerate([None, 2, 3], 1)
    ]
    matches = match_addresses(table("civic_addresses", civic_rows), gis).predictions
    assert dict(matches.select("address_id", "object_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_role_mining_assignments_grants_and_fit(spark, folder, tmp_path):
    groups_by_user = direct_groups(folder)
    roles = mine_roles(read_extract(spark, folder, "directory_entries"), str(tmp_path))
    assert row_multiset(roles.assignments.drop("role_id")) == row_multiset(
        (u, len(g)) for u, g in groups_by_user.items()
    )
    role_by_user = dict(roles.assignments.select("user_dn", "role_id").collect())
    role_sizes = Counter(role_by_user.values())
    assert None not in role_sizes and len(role_sizes) <= math.ceil(
        len(groups_by_user) / 10
    )
    membership_role_pairs = {
        (frozenset(groups), role_by_user[user])
        for user, groups in groups_by_user.items()
    }
    assert len(membership_role_pairs) == len(dict(membership_role_pairs))

    member_counts = Counter(
        (role_by_user[user], group)
        for user in groups_by_user
        for group in groups_by_user[user]
    )
    grants = [
        grant
        for grant, count in member_counts.items()
        if 2 * count > role_sizes[grant[0]]
    ]
    published = spark.read.parquet(f"{tmp_path}/role_grants.parquet")
    assert row_multiset(published.select("role_id", "group_dn")) == row_multiset(grants)
    granted_count = sum(role_sizes[role] for role, _ in grants)
    assert roles.fit == 2 * sum(member_counts[grant] for grant in grants) / (
        member_counts.total() + granted_count
    )
    if len(groups_by_user) >= 1000:
        assert roles.fit >= 0.65


@pytest.mark.parametrize("team_size, least_fit", [(10, 1.0), (8, 0.85)])
def test_equal_sized_teams_are_clustered_into_roles(
    table, tmp_path, team_size, least_fit
):
    users = [{"dn": f"u{n}", "object_class": ["user"]} for n in range(100 * team_size)]
    teams = [
        {
            "dn": f"team{n}",
            "object_class": ["group"],
            "members": [u["dn"] for u in users[n::100]],
        }
        for n in range(100)
    ]
    roles = mine_roles(table("directory_entries", users + teams), str(tmp_path))
    assert roles.assignments.select("role_id").distinct().count() == 10 * team_size
    assert roles.fit >= least_fit


def test_recommendation_ranking_and_holdout_hit_rate(spark, folder):
    groups_by_user = direct_groups(folder)
    holdout_groups = {
        user: min(
            (hashlib.md5(f"{user}|{group}".encode()).digest(), group)
            for group in groups
        )[1]
        for user, groups in groups_by_user.items()
        if len(groups) >= 3
    }
    entries = read_extract(spark, folder, "directory_entries")
    result = recommend_groups(entries)
    recommendations_by_user = defaultdict(list)
    for user, *recommendation in sorted(row_multiset(result.ranked).elements()):
        recommendations_by_user[user].append(recommendation)

    hits = 0
    for user, recommendations in recommendations_by_user.items():
        ranks, groups, scores = map(list, zip(*recommendations))
        assert ranks == [1, 2, 3, 4, 5][: len(set(groups))]
        assert scores == sorted(scores, reverse=True)
        assert set(groups) & groups_by_user[user] <= {holdout_groups.get(user)}
        hits += holdout_groups.get(user) in groups
    assert (result.held_out, result.found) == (len(holdout_groups), hits)
    if len(holdout_groups) >= 500:
        assert hits >= 0.7 * len(holdout_groups)
    assert row_multiset(
        recommend_groups(entries.repartition(3)).ranked
    ) == row_multiset(result.ranked)


def test_recommendations_match_brute_force_ranking(table):
    rng = random.Random(0)
    teams = [f"team{n}" for n in range(150)]
    groups_by_user = {
        f"u{n}": {"staff", *rng.sample(teams, n % 5)} for n in range(200)
    } | {"admin": {"staff", *teams[:120]}}
    members = {
        group: {user for user in groups_by_user if group in groups_by_user[user]}
        for group in ["staff", *teams]
    }
    entries = [{"dn": user, "object_class": ["user"]} for user in groups_by_user]
    entries += [
        {"dn": group, "object_class": ["group"], "members": list(users)}
        for group, users in members.items()
    ]

    def score(user, group):
        return max(
            len(members[antecedent] & members[group])
            / (len(members[antecedent]) + SHRINKAGE)
            for antecedent in groups_by_user[user]
        )

    expected = []
    for user in groups_by_user:
        top_groups = sorted(
            (-score(user, group), group)
            for group in set(members) - groups_by_user[user]
        )[:7]
        expected += [
            (user, rank, group, -negated_score)
            for rank, (negated_score, group) in enumerate(top_groups, 1)
        ]
    result = recommend_groups(
        table("directory_entries", entries), per_user=7, hold_out=False
    )
    assert row_multiset(result.ranked) == row_multiset(expected)


def test_miscoding_review_ranks_incorrectly_mapped_lines_first(spark, extracts):
    rng = random.Random(0)
    posting_profiles = {
        "fuel diesel": (40, 90, [1, 2, 10]),
        "salary overtime": (4000, 91, [3, 4, 20]),
    }
    lines = []
    for doc_id in range(600):
        memo, (base_amount, offset_account, accounts) = rng.choice(
            list(posting_profiles.items())
        )
        amount = rng.randrange(base_amount, 2 * base_amount)
        lines.append((2 * doc_id, doc_id, rng.choice(accounts), amount, memo))
        lines.append((2 * doc_id + 1, doc_id, offset_account, -amount, memo))
    crosswalk = [
        (old, "", "", new) for old, new in [(1, 10), (2, 10), (3, 20), (4, 10)]
    ]
    ranked = ledger_miscoding_review(
        spark, extracts(account_map=crosswalk, ledger_lines=lines)
    )
    miscoded_count = sum(line[2] == 4 for line in lines)
    for row in ranked.collect():
        assert (
            (row.old_index == 4)
            == (row.rank <= miscoded_count)
            == (row.entry_surprise > 0)
        )


def test_journal_mappings_with_swapped_targets_rank_near_top(spark, sample_folder):
    lines, journal_map = read_extracts(
        spark, sample_folder, "journal_lines", "journal_map"
    )
    before = (
        rank_crosswalk_entries(lines, load_mapping(journal_map))
        .orderBy("rank")
        .collect()
    )
    least_anomalous = [row for row in before if min(row.lines, row.peer_lines) >= 20][
        -10:
    ]
    swapped_targets = {
        row.old_index: other.new_index
        for row, other in zip(
            least_anomalous, least_anomalous[5:] + least_anomalous[:5]
        )
    }
    pairs = [
        (row.old_index, swapped_targets.get(row.old_index, row.new_index))
        for row in before
    ]
    after = rank_crosswalk_entries(
        lines, spark.createDataFrame(pairs, journal_map.schema)
    ).collect()
    assert sorted(row.rank for row in after) == list(range(1, len(before) + 1))
    assert (
        sum(
            row.old_index in swapped_targets and row.rank <= len(before) / 5
            for row in after
        )
        >= 8
    )


def test_every_remapped_line_is_ranked_once(spark, odd_folder):
    ranked = sorted(ledger_miscoding_review(spark, odd_folder).collect())
    remapped = run_sql(
        odd_folder, f"{WITH_MAPPING} SELECT line_id FROM moved WHERE mapped"
    )
    assert row_multiset((row.line_id,) for row in ranked) == row_multiset(remapped)
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.surprise, row.line_id))


def test_suggestions_recover_masked_crosswalk_targets(spark, large_folder):
    high_volume_merges_sql = f"""{WITH_MAPPING}
        , busy AS (
            SELECT account_index, result, mapped FROM moved GROUP BY ALL
            HAVING count(*) * 5000 >= (SELECT count(*) FROM ledger_lines))
        SELECT min(account_index) FILTER (mapped), result FROM busy
        GROUP BY result HAVING count(*) > 1"""
    holdout_targets = dict(
        row_multiset(run_sql(large_folder, high_volume_merges_sql)).keys()
    )
    account_map, lines = read_extracts(
        spark, large_folder, "account_map", "ledger_lines"
    )
    masked_target = when(
        ~col("old_index").isin(list(holdout_targets)), col("new_index")
    )
    suggestions = suggest_targets(
        account_map.withColumn("new_index", masked_target), lines
    )
    correct = row_multiset(
        suggestions.select("old_index", "suggested_index")
    ) & row_multiset(holdout_targets.items())
    assert len(holdout_targets) >= 20 and len(correct) >= 0.7 * len(holdout_targets)


def test_suggested_target_is_null_on_tie_or_without_evidence(table):
    entries = [(1, 10), (1, 11), (2, 20), (2, 21), (3, None)]
    documents = [(2, 21)] * 5 + [(7, 8)] * 20
    lines = [
        (2 * doc_id + n, doc_id, account)
        for doc_id, accounts in enumerate(documents)
        for n, account in enumerate(accounts)
    ]
    suggestions = suggest_targets(
        table("old_index bigint, new_index bigint", entries),
        table("ledger_lines", lines),
    )
    actual = suggestions.select(
        "old_index", "basis", "suggested_index", "shared_documents"
    )
    assert row_multiset(actual) == row_multiset(
        [(1, "tie", None, None), (2, "documents", 21, 5), (3, "none", None, None)]
    )


def test_each_unresolved_account_has_one_suggestion_row(spark, odd_folder):
    suggestions = crosswalk_suggestions(spark, odd_folder)
    assert row_multiset(suggestions.select("old_index", "problem")) == row_multiset(
        [(7, "conflict"), (8, "incomplete")]
    )
