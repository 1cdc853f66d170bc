"""Test polygons near the origin that cover each validity rule, paired with their expected validation status."""

import math

from tests.support.planar import rectangle

_SHELL = rectangle(0, 0, 400, 400)


def _ring(*vertices):
    return [*vertices, vertices[0]]


POLYGONS = {
    "plain": ("valid", [[_SHELL]]),
    "clockwise": ("valid", [[_SHELL[::-1]]]),
    "repeated points": (
        "valid",
        [[_ring((0, 0), (0, 0), (300, 0), (300, 0), (0, 300))]],
    ),
    "straight vertex": ("valid", [[_ring((0, 0), (100, 0), (300, 0), (0, 300))]]),
    "comb": (
        "valid",
        [
            [
                _ring(
                    (0, 0),
                    (400, 0),
                    (400, 350),
                    (380, 30),
                    (360, 350),
                    (340, 30),
                    (0, 350),
                )
            ]
        ],
    ),
    "hole": ("valid", [[_SHELL, rectangle(100, 100, 300, 300)]]),
    "hole touching once": (
        "valid",
        [[_SHELL, _ring((0, 200), (100, 100), (100, 300))]],
    ),
    "holes touching": (
        "valid",
        [[_SHELL, rectangle(100, 100, 200, 200), rectangle(200, 200, 300, 300)]],
    ),
    "members touching": ("valid", [[_SHELL], [rectangle(400, 400, 500, 500)]]),
    "members touching twice": (
        "valid",
        [[_SHELL], [_ring((400, 0), (600, 200), (400, 400), (500, 200))]],
    ),
    "island in a hole": (
        "valid",
        [[_SHELL, rectangle(50, 50, 350, 350)], [rectangle(120, 120, 280, 280)]],
    ),
    "speck": ("valid", [[rectangle(0, 0, 0.0625, 0.0625)]]),
    "no members": ("empty", []),
    "no rings": ("empty", [[]]),
    "open": ("bad_ring", [[_SHELL[:-1]]]),
    "short": ("bad_ring", [[_ring((0, 0), (100, 100))]]),
    "not a number": (
        "bad_ring",
        [[_ring((0, 0), (400, 0), (math.nan, 200), (400, 400))]],
    ),
    "empty hole": ("bad_ring", [[_SHELL, []]]),
    "one point": ("topology", [[[(0, 0)] * 4]]),
    "flat": ("topology", [[_ring((0, 0), (100, 100), (300, 300))]]),
    "spike": (
        "topology",
        [[_ring((0, 0), (400, 0), (400, 400), (500, 500), (400, 400), (0, 400))]],
    ),
    "bow tie": ("topology", [[_ring((0, 0), (400, 400), (400, 0), (0, 300))]]),
    "ring touching itself": (
        "topology",
        [[_ring((0, 0), (400, 0), (400, 400), (200, 0), (0, 400))]],
    ),
    "twice around": ("topology", [[_SHELL + _SHELL[1:]]]),
    "stray hole": ("topology", [[_SHELL, rectangle(500, 0, 600, 100)]]),
    "hole across the shell": ("topology", [[_SHELL, rectangle(300, 100, 500, 200)]]),
    "hole out through vertices": (
        "topology",
        [[_SHELL, _ring((300, 200), (400, 100), (500, 200), (400, 300))]],
    ),
    "hole along the shell": ("topology", [[_SHELL, rectangle(0, 100, 100, 200)]]),
    "hole cutting through": (
        "topology",
        [[_SHELL, _ring((0, 200), (200, 100), (400, 200), (200, 300))]],
    ),
    "hole in a hole": (
        "topology",
        [[_SHELL, rectangle(50, 50, 350, 350), rectangle(100, 100, 200, 200)]],
    ),
    "members overlapping": ("topology", [[_SHELL], [rectangle(200, 200, 600, 600)]]),
    "members sharing a side": ("topology", [[_SHELL], [rectangle(400, 0, 800, 400)]]),
    "member in a member": ("topology", [[_SHELL], [rectangle(100, 100, 200, 200)]]),
}
