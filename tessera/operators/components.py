"""Connected components of cells inside one block, for ``applyInPandas``.

This module holds only the per-group functions and what they need, and is
registered for pickling by value: the function then travels with the job,
so executors need only pandas, not this package.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Half of the 26 neighbour offsets; each adjacent pair is seen once from its smaller cell.
FORWARD = [o for o in product((-1, 0, 1), repeat=3) if o > (0, 0, 0)]

LABEL_SCHEMA = "cx int, cy int, cz int, lx int, ly int, lz int"


def label_block(block: pd.DataFrame) -> pd.DataFrame:
    """Union-find over the cells of one block; label = smallest cell of each component."""
    cells = list(zip(block["cx"].tolist(), block["cy"].tolist(), block["cz"].tolist()))
    index = {c: i for i, c in enumerate(cells)}
    parent = list(range(len(cells)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, (x, y, z) in enumerate(cells):
        for dx, dy, dz in FORWARD:
            j = index.get((x + dx, y + dy, z + dz))
            if j is not None:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    smallest: dict[int, tuple[int, int, int]] = {}
    for i, c in enumerate(cells):
        r = find(i)
        if r not in smallest or c < smallest[r]:
            smallest[r] = c
    labels = [smallest[find(i)] for i in range(len(cells))]
    return pd.DataFrame(
        {
            "cx": [c[0] for c in cells],
            "cy": [c[1] for c in cells],
            "cz": [c[2] for c in cells],
            "lx": [lab[0] for lab in labels],
            "ly": [lab[1] for lab in labels],
            "lz": [lab[2] for lab in labels],
        }
    )


def join_cells(links: pd.DataFrame) -> pd.DataFrame:
    """Each linked cell of one square (ax, ay) of 64 by 64 with the smallest cell it is connected with."""
    a, b = (links[f"{n}_x"].to_numpy(np.int64) * 64 + links[f"{n}_y"].to_numpy(np.int64) for n in "ab")
    label = np.arange(64 * 64)
    while True:
        heard = label.copy()
        np.minimum.at(heard, a, label[b])
        np.minimum.at(heard, b, label[a])
        heard = heard[heard]
        if (heard == label).all():
            break
        label = heard
    cell = np.unique(np.concatenate([a, b]))
    x, y = int(links["ax"].iloc[0]) * 64, int(links["ay"].iloc[0]) * 64
    return pd.DataFrame({"cx": x + cell // 64, "cy": y + cell % 64, "lx": x + label[cell] // 64, "ly": y + label[cell] % 64})


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["label_block"]))
