import math
from itertools import accumulate

import numpy as np
import pytest

from strikebook.network import queries
from strikebook.network.contagion import compute_centrality, compute_clearing_payments
from strikebook.operators import fixed_point
from tests.comparison import run_statement
from tests.frames import (
    configured,
    make_df,
    measure_shuffle_bytes,
    stored,
    collect_sorted_rows,
)


def load_debt_matrix(input_dir):
    """Return the sorted party IDs and a matrix whose entry (i, j) is the amount party i owes party j."""
    debts = run_statement("bilateral_margin", input_dir).to_pydict()
    parties, party_indices = np.unique(
        [debts["payer_id"], debts["receiver_id"]], return_inverse=True
    )
    matrix = np.zeros((len(parties), len(parties)))
    matrix[tuple(party_indices.reshape(2, -1))] = debts["amount"]
    return parties, matrix


def test_clearing_payments_match_naive_fixed_point_iteration(spark, tables_dir):
    parties, debts = load_debt_matrix(tables_dir)
    collateral_by_party = {
        row["cpty_id"]: row["collateral"] or 0
        for row in stored(tables_dir, "counterparts")
    }
    collateral = np.array(
        [
            (
                collateral_by_party[party]
                if 0 < collateral_by_party.get(party, 0) < math.inf
                else 0
            )
            for party in parties
        ]
    )
    paid = owed = debts.sum(axis=1)
    relative_liabilities = debts / np.maximum(owed, 0.01)[:, None]
    for _ in range(3000):
        paid = np.minimum(owed, collateral + paid @ relative_liabilities)

    assert (paid < owed).sum() > 5
    expected = np.column_stack(
        [parties, owed, paid @ relative_liabilities, paid, owed - paid]
    )
    assert np.array(
        collect_sorted_rows(queries.clearing_payments(spark, tables_dir))
    ) == pytest.approx(expected, rel=0, abs=1e-4)


def test_centrality_matches_stationary_distribution(spark, tables_dir):
    parties, debts = load_debt_matrix(tables_dir)
    num_parties = len(parties)
    claims = debts.sum(axis=0)
    transition_matrix = np.where(
        claims > 0, debts / np.maximum(claims, 0.01), 1 / num_parties
    )
    scores = np.linalg.solve(
        np.eye(num_parties) - 0.85 * transition_matrix,
        np.full(num_parties, 0.15 / num_parties),
    )

    expected = np.column_stack([parties, scores, (debts > 0).sum(axis=1)])
    assert np.array(
        collect_sorted_rows(queries.counterpart_centrality(spark, tables_dir))
    ) == pytest.approx(expected, rel=1e-8)


def test_centrality_iteration_shuffles_few_values_per_party(
    spark, tmp_path, monkeypatch
):
    convergence_checks = []
    compute_residual = fixed_point._unrest
    num_parties = 4000
    monkeypatch.setattr(
        fixed_point,
        "_unrest",
        lambda *args: convergence_checks.append(1) or compute_residual(*args),
    )
    party_id_exprs = (
        f"pmod(xxhash64(id, '{column}'), {num_parties}) AS {column}"
        for column in ("payer_id", "receiver_id")
    )
    debts_df = spark.range(10 * num_parties).selectExpr(
        *party_id_exprs, "pow(2, id % 17) AS amount"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, tmp_path, lambda: compute_centrality(debts_df)
        )
    assert (
        shuffle_bytes / (len(convergence_checks) * fixed_point._STEPS_PER_QUERY)
        < num_parties * 7 * 8
    )


def test_shortfall_propagates_through_long_chain_and_nearly_closed_clique(spark):
    chain_length, clique = 6000, range(-3, 0)
    chain_edges = [
        (party, party + 1, 1000.0 if party != 4000 else 100.0)
        for party in range(chain_length)
    ]
    # Each clique member owes the other two, and 0.01% of its payments go to an external party.
    clique_edges = [
        (payer, receiver, 4999.5)
        for payer in clique
        for receiver in clique
        if receiver != payer
    ]
    clique_edges += [(payer, -9, 1.0) for payer in clique]
    debts_df = make_df(
        spark,
        "payer_id bigint, receiver_id bigint, amount double",
        chain_edges + clique_edges,
    )
    collateral_df = make_df(
        spark,
        "cpty_id bigint, collateral double",
        [(party, 0.125) for party in range(-3, chain_length)],
    )

    chain_payments = accumulate(
        (owed for _, _, owed in chain_edges),
        lambda received, owed: min(owed, received + 0.125),
        initial=0,
    )
    expected = [0, *[1250] * 3, *list(chain_payments)[1:], 0]
    paid = [
        paid
        for _, paid in collect_sorted_rows(
            compute_clearing_payments(debts_df, collateral_df).select("cpty_id", "paid")
        )
    ]
    assert paid == pytest.approx(expected, rel=0, abs=0.005)


def test_clearing_payments_converge_in_few_passes_on_deep_layered_graph(
    spark, monkeypatch
):
    convergence_checks = []
    compute_residual = fixed_point._unrest
    monkeypatch.setattr(
        fixed_point,
        "_unrest",
        lambda *args: convergence_checks.append(1) or compute_residual(*args),
    )
    layers = np.random.default_rng(7).permutation(2002).reshape(-1, 2)
    relative_liabilities = np.array([[0.75, 0.25], [0.5, 0.5]])
    debts = [
        (payers[i], receivers[j], 1000 * relative_liabilities[i, j])
        for payers, receivers in zip(layers, layers[1:])
        for i in (0, 1)
        for j in (0, 1)
    ]
    collateral_df = make_df(
        spark,
        "cpty_id bigint, collateral double",
        [(party, 0.875) for party in layers.ravel()],
    )

    expected, paid = np.zeros(layers.size), np.zeros(2)
    for layer in layers[:-1]:
        expected[layer] = paid = np.minimum(1000, 0.875 + paid @ relative_liabilities)
    result_df = compute_clearing_payments(
        make_df(spark, "payer_id bigint, receiver_id bigint, amount double", debts),
        collateral_df,
    )
    assert [
        paid for _, paid in collect_sorted_rows(result_df.select("cpty_id", "paid"))
    ] == pytest.approx(expected, rel=0, abs=0.005)
    assert len(convergence_checks) <= 5
