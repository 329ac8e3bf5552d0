"""Output folder layout for the end-to-end jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class OutputLayout:
    """The output folders of one deployment. They can be on any storage that Spark can write to."""

    staging: str
    quality_reports: str
    warehouse: str
    reports: str

    @classmethod
    def under(cls, root: str) -> OutputLayout:
        """Create a layout with one subfolder of ``root`` per field, named after that field."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))
