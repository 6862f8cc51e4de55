"""Record linkage on facilities made up for the test, of which some changed their id."""

from __future__ import annotations

import random

from plantrisk.plans.linkage import relinked_facilities

COLUMNS = ("EPAFacilityID string, FacilityID long, ReceiptDate string, FacilityName string, FacilityStr1 string, FacilityZipCode string, "
           "ParentCompanyName string, FacilityLatDecDegs double, FacilityLongDecDegs double")


def made_up_filings(n: int, seed: int = 8) -> tuple[list[tuple], set[tuple[str, str]]]:
    """Filings, and the pairs of ids that are one site. Neighbours share street and ZIP code, but not the name."""
    rng, rows, pairs = random.Random(seed), [], set()
    syllables = ["al", "bor", "cen", "dra", "fen", "gar", "hol", "jun", "kel", "lan", "mar", "nex"]
    for site in range(n):
        name = " ".join("".join(rng.choices(syllables, k=3)) for _ in range(3))
        street, code = f"{site // 5 * 7 + 100} {'harbor oak mill rail'.split()[site % 4]} road", f"{10_000 + site // 5}"
        if site % 5 == 1:  # a neighbour of the site before
            street = rows[-1][4]
        owner, lat, lng = rng.choice(syllables) * 2, 30 + site // 5 / 10, -90.0
        old, new = f"{rng.getrandbits(60):x}", f"{rng.getrandbits(60):x}"
        moved = site % 3 == 0
        for year in range(2000, 2020, 4):
            late = moved and year > 2008
            rows.append((new if late else old, len(rows), f"{year}-0{rng.randrange(1, 10)}-11", f" {(name[0] + name[2:] if late else name).upper()}",
                         street[:-1] if late else street, code, owner if rng.random() < 0.8 else None, lat, lng))
        if moved:
            pairs.add((old, new))
    return rows, pairs


def test_moved_facilities_are_found(spark):
    rows, pairs = made_up_filings(400)
    odd = [(None, -1, None, None, None, None, None, None, None), ("lonely", -2, None, None, None, None, None, None, None)]
    filings = spark.createDataFrame(rows + rows[:9] + odd, COLUMNS)
    found = {(r.old_id, r.new_id): r.probability for r in relinked_facilities(filings).collect()}
    assert len(pairs & found.keys()) > 0.95 * len(pairs) and len(found.keys() - pairs) < 0.05 * len(pairs)
    assert all(0.5 <= p <= 1 for p in found.values())
    assert relinked_facilities(filings.limit(0)).count() == 0
