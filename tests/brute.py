"""Expected results from the stated laws, in plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain


def list_after(events: list[tuple[list, bool]]) -> list:
    """An item's list after ``events`` (tags, overwrite): the tags of its last overwrite, or else
    of its first event, then every other tag in the order of its first later appearance."""
    reset = max((i for i, (_, overwrite) in enumerate(events) if overwrite), default=0)
    kept = events[reset][0]
    later = dict.fromkeys(chain.from_iterable(tags for tags, _ in events[reset + 1:]))
    return [*kept, *(t for t in later if t not in kept)]


def events_by_item(start: dict, changes: list[tuple]) -> dict[str, list]:
    """(order, tags, overwrite) per item, the starting catalog first."""
    events = defaultdict(list, {k: [(None, v, True)] for k, v in start.items()})
    for order, item_id, tags, overwrite in sorted(changes, key=lambda c: c[0]):
        events[item_id].append((order, tags, overwrite))
    return events


def fold(start: dict, changes: list[tuple]) -> dict:
    """The catalog after ``changes`` (order, item_id, tags, overwrite)."""
    return {k: list_after([e[1:] for e in events]) for k, events in events_by_item(start, changes).items()}


def components(items: dict) -> dict:
    """Smallest key of each item's group of items linked by shared tags."""
    parent = {k: k for k in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holder = {}
    for k, tags in items.items():
        for t in tags:
            if t in holder:
                a, b = find(holder[t]), find(k)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                holder[t] = k
    return {k: find(k) for k in items}


def history(start: dict, changes: list[tuple]) -> dict:
    """seq -> (action, tags_after, changed) of every change."""
    out = {}
    for events in events_by_item(start, changes).values():
        lists = [list_after([e[1:] for e in events[:n]]) for n in range(1, len(events) + 1)]
        for n, (seq, _, overwrite) in enumerate(events):
            if seq is not None:
                action = "insert" if n == 0 else "overwrite" if overwrite else "append"
                out[seq] = (action, lists[n], n == 0 or lists[n] != lists[n - 1])
    return out
