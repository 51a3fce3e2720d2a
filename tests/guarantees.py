"""Brute-force checks of error bounds and invariants for queries with no exact expected result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests.comparison import query_reference_rows

USER_KEY = ("game_name", "os", "uid")
AUDIENCE_KEY = ("game_name", "os", "age", "gender")


def index_by_key(rows, *columns):
    rows_by_key = {tuple(row[name] for name in columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_uids_by_period(folder, period):
    query = (
        f"SELECT game_name, {period} AS p, list(uid) AS uids FROM logins GROUP BY ALL"
    )
    return {
        (row["game_name"], row["p"]): set(row["uids"])
        for row in query_reference_rows(folder, query)
    }


def roc_auc(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    negatives = np.sort(scores[~labels])
    num_below, num_at_or_below = (
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negatives)


def active_users_are_close(rows, folder):
    uids = get_uids_by_period(folder, "day")
    estimates = index_by_key(rows, "game_name", "day")
    assert estimates.keys() == uids.keys()
    for (game, day), row in estimates.items():
        for metric, days in (("dau", 1), ("wau", 7), ("mau", 30)):
            daily_uids = [uids.get((game, day - timedelta(n)), ()) for n in range(days)]
            assert row[metric] == pytest.approx(
                len(set().union(*daily_uids)), rel=0.05, abs=2
            )


def returners_are_close(rows, folder):
    uids = get_uids_by_period(folder, "date_trunc('week', day)::DATE")
    week = timedelta(7)
    estimates = index_by_key(rows, "game_name", "week_start")
    assert set(estimates) == {
        (game, start) for game, start in uids if (game, start + week) in uids
    }
    for (game, start), row in estimates.items():
        week_uids = uids[game, start]
        next_uids = uids[game, start + week]
        actual = row["users"], row["next_users"], row["returning_users"]
        tolerance = max(2, 0.05 * len(week_uids | next_uids))
        assert actual == pytest.approx(
            (len(week_uids), len(next_uids), len(week_uids & next_uids)), abs=tolerance
        )
        assert 0 <= actual[2] <= min(actual[:2])


def delays_have_the_right_ranks(rows, folder):
    groups = query_reference_rows(
        folder,
        """SELECT log_name, game_name, list_sort(list(epoch_us(received_at) - epoch_us(time))) us
        FROM events WHERE time IS NOT NULL GROUP BY ALL""",
    )
    estimates = index_by_key(rows, "log_name", "game_name", "permille")
    assert len(estimates) == 4 * len(groups)
    for group in groups:
        delays, count = group["us"], len(group["us"])
        quantiles = [
            estimates[group["log_name"], group["game_name"], p]
            for p in (500, 900, 990, 999)
        ]
        assert quantiles == sorted(quantiles, key=lambda row: row["delay_seconds"])
        for row in quantiles:
            micros = round(row["delay_seconds"] * 1e6)
            tolerance = 0.0005 * count + 1
            min_rank = bisect_left(delays, micros) + 1
            max_rank = bisect_right(delays, micros)
            assert row["events"] == count and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= count * row["permille"] / 1000
                <= max_rank + tolerance
            )


def heavy_accounts_are_found(rows, folder):
    counts = query_reference_rows(
        folder,
        """SELECT game_name, uid, count(*) AS n FROM events
        WHERE log_name = 'login' AND uid IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {
        key: row["n"] for key, row in index_by_key(counts, "game_name", "uid").items()
    }
    total = sum(exact_counts.values())
    heavy_hitters = index_by_key(rows, "game_name", "uid")
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert exact_counts[key] >= 0.001 * total and row["total_logins"] == total
        assert abs(row["logins"] - exact_counts[key]) <= 0.0005 * total


def churn_is_predicted(rows, folder):
    players = query_reference_rows(
        folder,
        """SELECT game_name, os, uid, length(bitmap) - length(rtrim(bitmap, '0')) AS idle,
            NOT EXISTS (SELECT 1 FROM logins l WHERE l.game_name = p.game_name AND l.uid = p.uid
                        AND day BETWEEN DATE '2024-03-01' AND DATE '2024-03-07') AS churned
        FROM players p""",
    )
    predictions = index_by_key(rows, *USER_KEY)
    assert predictions.keys() == index_by_key(players, *USER_KEY).keys()
    aligned = [predictions[key] for key in index_by_key(players, *USER_KEY)]
    labels = [row["churned"] for row in players]
    scores = [row["probability"] for row in aligned]
    assert [row["churned"] for row in aligned] == labels
    assert all(0 <= score <= 1 for score in scores)
    if len(rows) >= 1000:
        assert (
            roc_auc(scores, labels)
            >= roc_auc([row["idle"] for row in players], labels) - 0.02
        )
        assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)


def segments_fit(rows, folder):
    players = query_reference_rows(
        folder,
        """SELECT game_name, os, uid, right(bitmap, 28) AS habit FROM players
        WHERE length(bitmap) >= 28 AND contains(habit, '1')""",
    )
    assignments = index_by_key(rows, *USER_KEY)
    assert assignments.keys() == index_by_key(players, *USER_KEY).keys()
    if not rows:
        return
    aligned = [assignments[key] for key in index_by_key(players, *USER_KEY)]
    vectors = np.array([list(map(int, row["habit"])) for row in players])
    segments = np.array([row["segment"] for row in aligned])
    assert [row["active_days"] for row in aligned] == vectors.sum(axis=1).tolist()
    assert set(segments) == set(range(segments.max() + 1)) and segments.max() < 5
    bitmaps = [row["habit"] for row in players]
    assert len(set(zip(bitmaps, segments))) == len(set(bitmaps))

    def compute_inertia(labels):
        clusters = [vectors[labels == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    centroids = np.array(
        [vectors[segments == k].mean(axis=0) for k in range(segments.max() + 1)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments)), segments]
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        compute_inertia(segments)
        <= compute_inertia((vectors.sum(axis=1) - 1) // 6) + 1e-9
    )


def installs_are_predicted(rows, folder):
    audiences = query_reference_rows(
        folder,
        """WITH usable AS (SELECT * FROM costs WHERE impressions > 0 AND installs >= 0),
        training AS (SELECT * FROM usable WHERE day <= DATE '2024-02-15')
        SELECT game_name, os, age, gender, sum(impressions) AS shown, sum(installs) AS installed,
            (SELECT coalesce(sum(installs), 0) FROM training) AS learned_from,
            coalesce((SELECT sum(installs) / sum(impressions) FROM training t
                      WHERE t.age IS NOT DISTINCT FROM u.age),
                     (SELECT sum(installs) / sum(impressions) FROM training)) AS rate
        FROM usable u WHERE day > DATE '2024-02-15' GROUP BY game_name, os, age, gender""",
    )
    predictions = index_by_key(rows, *AUDIENCE_KEY)
    expected = index_by_key(audiences, *AUDIENCE_KEY)
    assert predictions.keys() == expected.keys()
    for key, row in predictions.items():
        assert row["impressions"] == expected[key]["shown"]
        assert row["installs"] == expected[key]["installed"]
        assert 0 <= row["predicted"] < float("inf")
    if audiences and audiences[0]["learned_from"] >= 5000:
        model_error = sum(
            abs(row["predicted"] - float(row["installs"])) for row in rows
        )
        baseline_error = sum(
            abs(a["rate"] * float(a["shown"]) - float(a["installed"]))
            for a in audiences
        )
        assert model_error <= 1.05 * baseline_error


def budget_is_kept_and_better_used(
    rows, folder, staging="ads_staging", last="2024-02-29"
):
    active_campaigns = query_reference_rows(
        folder,
        f"""SELECT * FROM {staging}
        -- becomes ads_staging
        SELECT campaign_name, game_name, os, sum(spend)::DOUBLE AS spend
        FROM (SELECT campaign_name, game_name, os, day, sum(spend) AS spend FROM costs
              WHERE day BETWEEN DATE '{last}' - 6 AND DATE '{last}' GROUP BY ALL)
        WHERE spend > 0 GROUP BY ALL""",
    )
    campaign_key = ("campaign_name", "game_name", "os")
    actual = {
        key: row["current_spend"]
        for key, row in index_by_key(rows, *campaign_key).items()
    }
    expected = {
        key: row["spend"]
        for key, row in index_by_key(active_campaigns, *campaign_key).items()
    }
    assert actual == pytest.approx(expected)
    totals = defaultdict(float)
    for row in rows:
        assert 0.5 - 1e-9 <= row["proposed_spend"] / row["current_spend"] <= 2 + 1e-9
        for metric in (
            "current_spend",
            "proposed_spend",
            "current_retained",
            "proposed_retained",
        ):
            totals[metric] += row[metric] or 0
    assert totals["proposed_spend"] == pytest.approx(totals["current_spend"])
    assert totals["proposed_retained"] >= totals["current_retained"] * (1 - 1e-6)


GUARANTEES = {
    "approx_active_users": active_users_are_close,
    "approx_weekly_return": returners_are_close,
    "approx_arrival_delay": delays_have_the_right_ranks,
    "approx_heavy_accounts": heavy_accounts_are_found,
    "churn_prediction": churn_is_predicted,
    "player_segments": segments_fit,
    "install_rate_model": installs_are_predicted,
    "budget_reallocation": budget_is_kept_and_better_used,
    "second_account_budget": partial(
        budget_is_kept_and_better_used, staging="budget_staging", last="2024-03-14"
    ),
}
