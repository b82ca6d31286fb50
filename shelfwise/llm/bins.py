"""Bin packing for a bounded group of items: best-fit decreasing, refined by local search."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

type Bin = list[int]


class _BinIndex:
    """Index of bins by small integer key, with a bitmask for nearest-key lookups."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, key: int, bin_id: int) -> None:
        self._bins[key][bin_id] = None
        self._in_use |= 1 << key

    def remove(self, key: int, bin_id: int) -> None:
        del self._bins[key][bin_id]
        if not self._bins[key]:
            self._in_use ^= 1 << key

    def latest(self, key: int) -> int:
        return next(reversed(self._bins[key]))

    def least_from(self, key: int) -> int | None:
        high_bits = self._in_use >> key
        return key + (high_bits & -high_bits).bit_length() - 1 if high_bits else None

    def greatest_up_to(self, key: int) -> int:
        return (self._in_use & ((2 << key) - 1)).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    by_free_space = _BinIndex()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        free_space = by_free_space.least_from(sizes[item])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = by_free_space.latest(free_space)
            by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        by_free_space.add(free_space - sizes[item], bin_id)
    return bins


def refine_packing(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins while doing so increases the sum of squared loads.

    Each exchange swaps one or two items from an emptier bin for up to two items of smaller total
    size. This concentrates free space in the emptiest bins, which are dropped once empty.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from the later ones. Return whether any item moved."""
    loads = [sum(sizes[item] for item in items) for items in bins]
    underfull = [bin_id for bin_id, load in enumerate(loads) if load < capacity]
    underfull.sort(key=lambda bin_id: -loads[bin_id])
    donor_subsets, donors = {}, _BinIndex()

    def add_donor(bin_id: int) -> None:
        donor_subsets[bin_id] = _subsets_by_size(bins[bin_id], sizes)
        for total in donor_subsets[bin_id]:
            donors.add(total, bin_id)

    def pop_donor(bin_id: int) -> dict[int, tuple[int, ...]]:
        for total in donor_subsets[bin_id]:
            donors.remove(total, bin_id)
        return donor_subsets.pop(bin_id)

    for bin_id in underfull:
        add_donor(bin_id)
    moved = False
    for target in underfull:
        subsets, free_space = pop_donor(target), capacity - loads[target]
        while free_space and bins[target]:
            gain, outgoing_size = max(
                (donors.greatest_up_to(total + free_space) - total, total)
                for total in subsets
            )
            if gain <= 0:
                break
            donor = donors.latest(outgoing_size + gain)
            if loads[target] + gain <= loads[donor]:
                break
            _move_items(
                pop_donor(donor)[outgoing_size + gain], bins[donor], bins[target]
            )
            _move_items(subsets[outgoing_size], bins[target], bins[donor])
            loads[target] += gain
            loads[donor] -= gain
            add_donor(donor)
            subsets, free_space, moved = (
                _subsets_by_size(bins[target], sizes),
                free_space - gain,
                True,
            )
    return moved


def _subsets_by_size(items: Bin, sizes: Sequence[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with at most two items to one subset with that total."""
    by_size = defaultdict(list)
    for item in items:
        by_size[sizes[item]].append(item)
    candidates = [item for group in by_size.values() for item in group[:2]]
    subsets = (
        subset for count in (2, 1, 0) for subset in combinations(candidates, count)
    )
    return {sum(sizes[item] for item in subset): subset for subset in subsets}


def _move_items(items: Sequence[int], source: Bin, destination: Bin) -> None:
    for item in items:
        source.remove(item)
        destination.append(item)
