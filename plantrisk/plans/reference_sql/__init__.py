"""DuckDB SQL stating what several datasets and analytics return, over the raw tables registered
as views under their lake names. Used by the test-suite as an independent statement of results."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
