"""Test the account-device graph queries against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from paysieve.operators import paths
from paysieve.plans import profiles
from paysieve.plans.screening_sql import RULE_ALERTS
from tests.support import (
    assert_rows_equal,
    run_sql,
    table_rows,
    make_transaction,
    write_tables,
)


class Graph:
    def __init__(self, data_dir):
        rows = [
            row
            for row in table_rows(data_dir, "card_transactions")
            if row["account_id"]
        ]
        self.rows = Counter(row["account_id"] for row in rows)
        self.alerts = Counter(run_sql(data_dir, RULE_ALERTS)["account_id"].to_pylist())
        self.devices = defaultdict(set)
        self.users = defaultdict(set)
        for row in rows:
            if row["device_id"]:
                self.devices[row["account_id"]].add(row["device_id"])
                self.users[row["device_id"]].add(row["account_id"])

    def distances_from(self, source):
        distances, queue = {source: 0}, [source]
        for account in queue:
            for neighbor in {
                user for device in self.devices[account] for user in self.users[device]
            } - distances.keys():
                distances[neighbor] = distances[account] + 1
                queue.append(neighbor)
        return distances


def expected_rings(data_dir):
    graph, rings = Graph(data_dir), {}
    for account in graph.rows:
        if account not in rings:
            members = graph.distances_from(account)
            alert_count = sum(graph.alerts[member] for member in members)
            rings |= dict.fromkeys(
                members,
                {
                    "ring_id": min(members),
                    "ring_size": len(members),
                    "ring_alerts": alert_count,
                },
            )
    return [{"account_id": account} | ring for account, ring in rings.items()]


def expected_distances(data_dir):
    graph = Graph(data_dir)
    distances = defaultdict(list)
    blocked_ids = {
        row["account_id"] for row in table_rows(data_dir, "blocked_accounts")
    }
    for source in graph.rows:
        if source in blocked_ids or source.startswith("ACC_BLACKLIST_"):
            for account, hops in graph.distances_from(source).items():
                distances[account].append((hops, source))
    return [
        dict(
            zip(
                ("account_id", "hops", "nearest_source"), (account_id, *min(candidates))
            )
        )
        for account_id, candidates in distances.items()
    ]


def expected_risks(data_dir):
    graph = Graph(data_dir)
    own_risk = {
        account: graph.alerts[account] / tx_count
        for account, tx_count in graph.rows.items()
    }
    risk = own_risk
    for _ in range(10):
        device_risk = {
            device: fmean(risk[user] for user in users)
            for device, users in graph.users.items()
        }
        risk = own_risk | {
            account_id: (own_risk[account_id] + fmean(map(device_risk.get, devices)))
            / 2
            for account_id, devices in graph.devices.items()
        }
    return [
        {"account_id": account, "own_risk": own_risk[account], "risk": risk[account]}
        for account in own_risk
    ]


CHECKS = [
    (profiles.account_rings, expected_rings),
    (profiles.blacklist_distance, expected_distances),
    (profiles.risk_propagation, expected_risks),
]


@pytest.mark.parametrize(("query", "expected"), CHECKS)
def test_matches_reference_on_full_tables(spark, data_dir, query, expected):
    assert_rows_equal(query(spark, data_dir), expected(data_dir))


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory):
    """Write a long account chain with branches, cycles and a blocked account at each end.

    A third of the accounts share one high-degree kiosk device.
    """
    rng = random.Random(5)
    accounts = [f"ACC_{number}" for number in rng.sample(range(10_000), 900)]
    chain = accounts[:501]
    branches = accounts[501:600]
    kiosk_accounts = accounts[600:]
    edges = [
        (account, f"LINK_{position + offset}")
        for position, account in enumerate(chain)
        for offset in (0, 1)
    ]
    for account in branches:
        position = rng.randrange(500)
        edges += [
            (account, f"LINK_{position + offset}")
            for offset in range(rng.randint(1, 2))
        ]
    edges += [(account, "KIOSK") for account in [*kiosk_accounts, chain[200]]]
    edges += [
        ("ACC_BLACKLIST_1", None),
        ("ACC_ALONE", ""),
        ("", "KIOSK"),
        (None, "LINK_9"),
        ("ACC_OWN", "OWN"),
    ]
    rows = [
        make_transaction(
            index,
            account_id=account,
            device_id=device,
            amount=rng.choice([5.0, 5.0, -1.0]),
        )
        for index, (account, device) in enumerate(edges * 2)
    ]
    blocked_rows = [
        {"account_id": account}
        for account in (chain[0], chain[0], chain[-1], "ACC_UNSEEN")
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangle"),
        card_transactions=rows,
        blocked_accounts=blocked_rows,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "expected"), CHECKS)
def test_matches_reference_on_long_chain_with_high_degree_device(
    spark, tangle_dir, query, expected
):
    assert_rows_equal(query(spark, tangle_dir), expected(tangle_dir))


def test_long_chain_into_dense_component_converges_in_few_iterations(
    spark, monkeypatch, tmp_path
):
    calls = []
    original_bypass = paths._bypass
    rng = random.Random(1)
    monkeypatch.setattr(
        paths,
        "_bypass",
        lambda *dfs, seed: calls.append(seed) or original_bypass(*dfs, seed),
    )
    edges = [
        (f"ACC_{position}", f"LINK_{position + offset}")
        for position in range(501)
        for offset in (0, 1)
    ]
    edges += [
        (f"ACC_{number}", f"SHOP_{rng.randrange(150)}")
        for number in range(500, 900)
        for _ in range(4)
    ]
    rows = [
        make_transaction(index, account_id=account, device_id=device)
        for index, (account, device) in enumerate(edges)
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=rows, blocked_accounts=[{"account_id": "ACC_0"}]
    )
    assert_rows_equal(
        profiles.blacklist_distance(spark, data_dir), expected_distances(data_dir)
    )
    assert len(calls) < 40
