"""Unoptimized, scalar reference implementations of the formulas and algorithms under test."""

import math
from collections import Counter


def normal(x):
    return math.erfc(-x / math.sqrt(2)) / 2


def black_scholes(spot, strike, volatility, years, call_put, rate=0.01):
    forward = spot * math.exp(rate * years)
    std_dev = volatility * math.sqrt(years)
    d2 = math.log(forward / strike) / std_dev - std_dev / 2
    call = forward * normal(d2 + std_dev) - strike * normal(d2)
    return math.exp(-rate * years) * (
        call - (forward - strike) if call_put == "P" else call
    )


def price_with_tree(
    spot, strike, volatility, years, call_put, early_exercise, steps=100, rate=0.01
):
    dt = years / steps
    up = math.exp(volatility * math.sqrt(dt))
    prob_up = (math.exp(rate * dt) - 1 / up) / (up - 1 / up)

    def payoff(level, up_moves):
        gain = spot * up ** (2 * up_moves - level) - strike
        return max(0, -gain if call_put == "P" else gain)

    values = [payoff(steps, up_moves) for up_moves in range(steps + 1)]
    for level in reversed(range(steps)):
        pairs = zip(values, values[1:])
        values = [
            math.exp(-rate * dt) * (prob_up * up_value + (1 - prob_up) * down_value)
            for down_value, up_value in pairs
        ]
        if early_exercise:
            values = [
                max(value, payoff(level, up_moves))
                for up_moves, value in enumerate(values)
            ]
    return values[0]


def evaluate_garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and the variance forecast after the last return."""
    variance = mean_square = sum(r * r for r in returns) / len(returns)
    log_likelihood = 0
    for r in returns:
        log_likelihood -= (math.log(variance) + r * r / variance) / 2
        variance = (1 - alpha - beta) * mean_square + alpha * r * r + beta * variance
    return log_likelihood, variance


def positions(deals):
    """Return the non-zero net volume per (instrument, counterparty)."""
    net_volumes = Counter()
    for deal in deals:
        if None not in (deal["buyer_id"], deal["seller_id"], deal["volume"]):
            net_volumes[deal["instrument_id"], deal["buyer_id"]] += deal["volume"]
            net_volumes[deal["instrument_id"], deal["seller_id"]] -= deal["volume"]
    return {key: volume for key, volume in net_volumes.items() if volume}


def find_connected_components(edges):
    """Return sorted (graph, node, smallest node in component, component size) rows for (graph, a, b) edges."""
    components = {}
    for graph, a, b in edges:
        merged = components.get((graph, a), {a}) | components.get((graph, b), {b})
        components.update({(graph, node): merged for node in merged})
    return sorted(
        (graph, node, min(members), len(members))
        for (graph, node), members in components.items()
    )


def root(parents, node):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return min(path[path.index(parents[path[-1]]) :])
        path.append(parents[path[-1]])
    return path[-1]
