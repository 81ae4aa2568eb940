"""The trust graph's rules in plain Python, stated as sets of paths, to check the Spark jobs on small inputs.

Events are dicts with block_number, log_index, kind, space_id, topic_id and target_space_id.
"""

from __future__ import annotations

TRUST = ("verified", "related")


def in_order(events: list[dict]) -> list[dict]:
    """Each chain position once."""
    return [e for _, e in sorted({(e["block_number"], e["log_index"]): e for e in events}.items())]


def members(events: list[dict], topic: str) -> set:
    return {e["space_id"] for e in events if e["kind"] == "space_created" and e["topic_id"] == topic}


def links(events: list[dict], full: bool) -> dict:
    """{source: {target: (edge type, topic)}}; of parallel edges trust comes first, then the earliest, then the smallest topic."""
    ranked = []
    for n, e in enumerate(in_order(events)):
        if e["kind"] in TRUST:
            ranked.append(((0, n, ""), e["space_id"], e["target_space_id"], (e["kind"], None)))
        elif e["kind"] == "subtopic" and full:
            ranked += [((1, n, e["topic_id"]), e["space_id"], m, ("topic", e["topic_id"])) for m in members(events, e["topic_id"])]
    found = {}
    for _, source, target, label in sorted(ranked, reverse=True):  # the best label is written last
        found.setdefault(source, {})[target] = label
    return found


def shortest(edges: dict, root: str) -> dict:
    """{space: path}: of its shortest paths from the root, the one that sorts first."""
    known = newest = {root: (root,)}
    while newest:
        steps = sorted((path + (target,) for space, path in newest.items() for target in edges.get(space, {}) if target not in known), reverse=True)
        newest = {path[-1]: path for path in steps}
        known = known | newest
    return known


def tree_rows(events: list[dict], root: str, full: bool) -> list[tuple]:
    """(space, depth, parent, edge type, topic) of a root's spanning tree."""
    edges = links(events, full)
    return sorted(
        (space, len(path) - 1, *((path[-2], *edges[path[-2]][space]) if len(path) > 1 else (None, "root", None)))
        for space, path in shortest(edges, root).items()
    )


def canonical_rows(events: list[dict], root: str) -> list[tuple]:
    """(steps, space, parent, edge type, topic, depth) of every occurrence in the canonical tree.

    An occurrence's steps run through the root's own tree and then through copies, each entered at a source that is larger
    than the one before it and does not occur above itself.
    """
    trust, every = links(events, False), links(events, True)
    canonical = shortest(trust, root)
    entries = {
        (e["space_id"], e["topic_id"], m)
        for e in events if e["kind"] == "subtopic" and e["space_id"] in canonical
        for m in members(events, e["topic_id"]) if m in canonical
    }
    copies = {m: {s: p for s, p in shortest(every, m).items() if canonical.keys() >= set(p)} for _, _, m in entries}

    def walk(above: tuple, first: tuple, paths: dict, edges: dict, parent: str | None, label: tuple, source: str):
        for space, path in paths.items():
            steps = above + (first,) + tuple((False, None, s) for s in path[1:])
            own = (path[-2], *edges[path[-2]][space]) if len(path) > 1 else (parent, *label)
            yield steps, space, *own, len(steps) - 1
            if space > source and space not in [s for _, _, s in steps[:-1]]:
                for _, topic, m in (e for e in entries if e[0] == space):
                    yield from walk(steps, (True, topic, m), copies[m], every, space, ("topic", topic), space)

    return sorted(walk((), (False, None, root), canonical, trust, None, ("root", None), ""))


def affected(events: list[dict], roots: list[str]) -> set:
    """(block, log, root) of each event that touches a space which the root reached before it."""
    events, found = in_order(events), set()
    for n, e in enumerate(events):
        before = events[:n]
        touched = {e["space_id"], e["target_space_id"]} if e["kind"] in TRUST else set()
        if e["kind"] == "subtopic":
            touched = {e["space_id"]} | members(before, e["topic_id"])
        if e["kind"] == "space_created":
            touched = {b["space_id"] for b in before if b["kind"] == "subtopic" and b["topic_id"] == e["topic_id"]}
        edges = links(before, True) if touched else {}
        found |= {(e["block_number"], e["log_index"], r) for r in roots if touched & shortest(edges, r).keys()}
    return found
