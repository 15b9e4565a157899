"""A plain restatement of the conversation prefix trie."""

from __future__ import annotations

import hashlib


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """One tuple for each distinct prefix of the (role, text) sequences, in the order of the columns."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    children = {prefix: [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix] for prefix in members}
    rows = []
    for prefix, inside in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(inside) if conversations[c] == prefix)
        rows.append((
            min(inside), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(inside), len(children[prefix]),
            sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])
