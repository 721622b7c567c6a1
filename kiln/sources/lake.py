"""Folder layout of one lake: layers, quarantine, rejects and warehouse."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths of every table under one root folder on shared storage."""

    root: str
    fmt: str = "parquet"

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self) -> str:
        return f"{self.root}/quarantine/raw_lines"

    def type_quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}_type_errors"

    def rejects(self, feed: str) -> str:
        return f"{self.root}/rejects/{feed}"

    def warehouse(self, target: str) -> str:
        return f"{self.root}/warehouse/{target}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"
