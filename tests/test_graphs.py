import random

import numpy as np
import pytest

from skystrata.reports.airports import airport_hub_rank, airport_min_legs
from tests.builders import flight, flights_of
from tests.comparing import collect_rows


def make_flight_network(spark, legs, *extra_flights):
    flights = (
        flight(number, origin_code=origin, dest_code=dest)
        for number, (origin, dest) in enumerate(legs)
    )
    return flights_of(spark, *flights, *extra_flights)


def reference_pagerank(legs, damping):
    airports = sorted({airport for leg in legs for airport in leg})
    adjacency = np.zeros((len(airports), len(airports)))
    for origin, dest in legs:
        adjacency[airports.index(origin), airports.index(dest)] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(airports)
    return dict(zip(airports, np.linalg.matrix_power(transition_matrix, 1024)[0]))


@pytest.mark.parametrize("damping", [0.85, 0.2])
def test_hub_scores_match_reference_pagerank(spark, damping):
    rng = random.Random(0)
    legs = [
        (rng.choice(["", *"AAABCDE"]), rng.choice(["", "dead end", *"ABCD"]))
        for _ in range(60)
    ]
    ranked_df = airport_hub_rank(
        make_flight_network(spark, legs, flight(99, dest_code="unflown", cancelled=1)),
        damping,
    )
    scores = dict(collect_rows(ranked_df, "airport_code", "hub_score"))
    assert scores == pytest.approx(reference_pagerank(legs, damping), rel=1e-9)


def test_shortest_paths_are_directed_and_have_no_depth_limit(spark):
    length = 60
    chain = [(f"A{stop}", f"A{stop + 1}") for stop in range(length)]
    other_carrier_shortcut = flight(
        0, carrier_code="YY", origin_code="A0", dest_code="A5"
    )
    flights_df = make_flight_network(
        spark, [*chain, ("A0", "A0"), ("cut off", "A0")], other_carrier_shortcut
    )
    min_legs_df = airport_min_legs(flights_df).where(
        "carrier_code = 'ZZ' AND hub_code = 'A0'"
    )
    expected = {f"A{stop}": stop for stop in range(length + 1)} | {"cut off": None}
    assert dict(collect_rows(min_legs_df, "airport_code", "min_legs")) == expected
