import random
from collections import defaultdict

import pytest

from tillwatch.operators.components import connected_groups

_RNG = random.Random(3)
GRAPHS = {
    "long chain": [(member, member + step) for member in range(400) for step in (0, 1)],
    "one crowded link": [(member, 0) for member in range(2000)],
    "one busy member": [
        (member, link) for link in range(1, 1000) for member in (0, link)
    ],
    "random with repeats": [
        (_RNG.randrange(500), _RNG.randrange(500)) for _ in range(450)
    ]
    * 2,
    "nothing shared": [(1, 1), (1, 2), (2, 3)],
}


def reference_components(edges):
    members_by_link = defaultdict(set)
    for member, link in edges:
        members_by_link[link].add(member)
    components = []
    for members in members_by_link.values():
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    return sorted(sorted(component) for component in components if len(component) > 1)


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference_implementation(spark, shape):
    components = defaultdict(list)
    for member, label in connected_groups(
        spark.createDataFrame(GRAPHS[shape], "member int, link int")
    ).collect():
        components[label].append(member)
    assert sorted(map(sorted, components.values())) == reference_components(
        GRAPHS[shape]
    )
    assert all(label in members for label, members in components.items())
