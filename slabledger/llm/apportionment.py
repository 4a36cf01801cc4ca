"""Weighted apportionment of a total among parties, subject to per-party caps."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Split `total` into exact shares by weight, redistributing any excess over a cap.

    A zero-weight party gets nothing. If all other parties reach their caps, the shares can sum to
    less than `total`.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = (party for party, weight in enumerate(weights) if weight)
    for party in sorted(
        eligible_parties, key=lambda party: Fraction(caps[party]) / weights[party]
    ):
        shares[party] = min(
            Fraction(caps[party]), Fraction(total) * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def allocate_sainte_lague(
    seats: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate seats using the Sainte-Laguë method with per-party caps.

    Each seat goes to the party below its cap with the highest weight / (2 * allocated seats + 1).
    Ties go to the lower index. Rounding any exact shares yields a valid intermediate state of this
    procedure, so it starts from a nearly complete allocation instead of from zero.
    """
    initial_seats = max(0, seats - Fraction(len(weights), 2))
    allocated = [
        int(share + Fraction(1, 2))
        for share in allocate_capped_shares(initial_seats, weights, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(weights[party]) / (2 * allocated[party] + 1), party

    heap = [
        make_heap_entry(party)
        for party, cap in enumerate(caps)
        if weights[party] and allocated[party] < cap
    ]
    heapq.heapify(heap)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
