"""Serial reference implementations of the corpus operators, sharing no code with the library."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import compress, groupby, pairwise


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_repeated_runs(
    texts: list[bytes], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicate byte spans and remaining bytes by counting every substring."""
    counts = Counter(
        t[offset : offset + length]
        for t in texts
        for offset in range(len(t) - length + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def repair_conversation(
    rows: list[tuple], rerole=2, delete=3, insert=2, truncated=1
) -> tuple[dict, list]:
    """Repair (turn, role, text) rows by best-first search with the given edit costs.

    Returns the repair report and the repaired messages.
    """
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    )
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = not last, (role, text) in seen, last not in ".!?"
        faults.append(next(compress(("blank", "duplicate", "truncated"), checks), None))
        seen.add((role, text))

    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, position, last, messages = heapq.heappop(queue)
        if position == len(rows) and last in ("", "a"):
            break
        if (position, last) in visited:
            continue
        visited.add((position, last))
        transitions = [("I", insert, 0, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            _, role, text = rows[position]
            heapq.heappush(
                queue, (cost + delete, audit + "D", position + 1, last, messages)
            )
            if faults[position] in (None, "truncated"):
                penalty = truncated if faults[position] else 0
                transitions.append(("K", penalty, 1, role, text))
                transitions += [
                    ("R", rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, rows_consumed, role, text in transitions:
            if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                state = position + rows_consumed, role[0], [*messages, (role, text)]
                heapq.heappush(queue, (cost + edit_cost, audit + edit, *state))

    turns = {turn for turn, _, _ in rows} - {None}
    role_pairs = (a[1][:1] + b[1][:1] for a, b in pairwise(rows))
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(map(":".join, messages))),
    }, messages


def compute_leaf_hash(row: dict, columns: tuple[str, ...]) -> str:
    values = (row[name] for name in columns)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of ``leaves`` and an inclusion proof for each leaf."""
    proofs, positions, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for leaf_index, position in enumerate(positions):
            positions[leaf_index], slot = divmod(position, arity)
            group = groups[positions[leaf_index]]
            proofs[leaf_index].append(
                {"slot": slot, "siblings": group[:slot] + group[slot + 1 :]}
            )
        level = [sha256("".join(group)) for group in groups]
    return level[0], proofs


def manifest(rows: list[dict], columns: tuple[str, ...], arity: int = 2) -> list[dict]:
    """Return each row's ID, leaf hash, subroot, root and inclusion proof, in leaf order."""

    def sort_key(row: dict) -> tuple:
        keys = ((row[name] is not None, row[name]) for name in ("lang", "doc_id"))
        return (*keys, compute_leaf_hash(row, columns))

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row, columns) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        {
            "doc_id": row["doc_id"],
            "leaf": compute_leaf_hash(row, columns),
            "subroot": subroot,
            "root": root,
        }
        | {"proof": proof + subroot_proof}
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def compute_root_from_proof(leaf: str, proof: list[dict]) -> str:
    """Recompute the Merkle root from ``proof``, hashing every node from scratch."""
    for step in proof:
        slot, siblings = step["slot"], step["siblings"]
        leaf = sha256("".join([*siblings[:slot], leaf, *siblings[slot:]]))
    return leaf


def group_by_conversation(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return grouped
