"""SimHash fingerprints of word windows, and a multi-index over them, in built-in functions only."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def fingerprints(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """A row for each ascending width: its place `table`, and the SimHash of `hashes` from `start`.

    A bit is set if most words of the window have it set, so a word weighs as often as it occurs.
    All 64 votes are counted at once, in binary: a plane is a column that holds one digit of every
    count. A wider window goes on from the counts of the one before. Words past the end vote 0.
    """
    own_columns, names = windows.columns, (f"plane{no}" for no in count())
    planes: dict[int, list[str]] = {0: []}
    finished: list[str] = []

    def define(expressions: dict[int, list[str]], *more: str) -> None:
        nonlocal windows, planes
        planes = {
            digit: [next(names) for _ in terms] for digit, terms in expressions.items()
        }
        columns = [
            f"{term} AS {name}"
            for digit, terms in expressions.items()
            for term, name in zip(terms, planes[digit])
        ]
        windows = windows.selectExpr(*own_columns, *finished, *columns, *more)

    for counted, width in zip([0, *widths], widths):
        votes = [
            f"coalesce(get(hashes, start + {place}), 0L)"
            for place in range(counted, width)
        ]
        define({**planes, 0: planes[0] + votes})
        while any(len(terms) > 1 for terms in planes.values()):
            define(_add_planes(planes, digits=width.bit_length()))
        majority = _threshold_mask(
            [terms[0] for _, terms in sorted(planes.items())], width // 2 + 1
        )
        # An explode starts a new generated method. A single one would be too long to be compiled.
        define(planes, f"explode(array({majority})) AS fingerprint{width}")
        finished.append(f"fingerprint{width}")
    each_width = F.posexplode(F.array(*finished)).alias("table", "fingerprint")
    return windows.select(*own_columns, each_width)


def block_keys(fingerprint: Column, table: Column) -> Column:
    """An array with a key for each block. Keys of different blocks or tables never meet."""
    keys = [
        F.shiftright(fingerprint, block * BLOCK_BITS)
        .bitwiseAND(2**BLOCK_BITS - 1)
        .bitwiseOR(F.shiftleft((table * BLOCKS + block).cast("bigint"), BLOCK_BITS))
        for block in range(BLOCKS)
    ]
    return F.array(*keys)


def block_flip_masks(radius: int) -> list[int]:
    """The bit masks under which an index must list each block to be complete within `radius`.

    Two fingerprints that differ in at most `radius` bits differ in at most `radius // BLOCKS` bits
    of one of their blocks.
    """
    return [
        sum(1 << bit for bit in bits)
        for flipped in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), flipped)
    ]


def _add_planes(planes: dict[int, list[str]], digits: int) -> dict[int, list[str]]:
    """One layer of adders: three planes of a digit, or its last two, become a sum and a carry."""
    added: dict[int, list[str]] = defaultdict(list)
    for digit in range(digits):
        terms, awaits_carry = list(planes.get(digit, ())), bool(added[digit])
        if len(terms) == 2 and not awaits_carry:
            a, b = terms.pop(), terms.pop()
            added[digit].append(f"{a} ^ {b}")
            added[digit + 1].append(f"{a} & {b}")
        while len(terms) >= 3:
            a, b, c = terms.pop(), terms.pop(), terms.pop()
            added[digit].append(f"{a} ^ {b} ^ {c}")
            added[digit + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
        added[digit] += terms
    return {digit: terms for digit, terms in added.items() if terms and digit < digits}


def _threshold_mask(digits: Sequence[str], least: int) -> str:
    """The bits whose count, given by its planes from the lowest digit up, reaches `least`."""
    reached = "-1L"
    for digit, plane in enumerate(digits):
        reached = f"({plane} {'&' if least >> digit & 1 else '|'} {reached})"
    return reached
