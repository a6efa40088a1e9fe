"""Connected components of random graphs, against plain Python."""

import random

import numpy as np
import pytest

from ridegrid.llm import components


def smallest(links):
    """Each node's smallest connected node, for nodes that have another."""
    near = {}
    for u, v in links:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return {(n, c) for n, c in found.items() if n != c}


def graph():
    draw = random.Random(5)
    chain = list(range(1000, 1200))
    draw.shuffle(chain)
    return [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + list(zip(chain, chain[1:]))


def test_spanning_links_tie_every_node_to_its_smallest():
    links = [(u, v) for u, v in graph() if u != v]
    u, v = components.spanning(*np.array(links).T)
    assert len(u) == len(set(u.tolist()))
    assert set(zip(u.tolist(), v.tolist())) == smallest(links)


@pytest.mark.parametrize("tasks", [1, 7])
def test_components_of_a_graph_in_one_task_and_in_several(spark, monkeypatch, tasks):
    written = []
    keep = components.kept
    monkeypatch.setattr(components, "kept", lambda df, purpose: written.append(purpose) or keep(df, purpose))
    if tasks > 1:
        monkeypatch.setattr(components, "_spanned", lambda batches: batches)
    links = [(u, v) for u, v in graph() if u != v]
    got = components.components(spark.createDataFrame([*graph(), (None, 1)], "u long, v long").repartition(tasks)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == smallest(links)
    assert tasks > 1 or len(written) == 1
