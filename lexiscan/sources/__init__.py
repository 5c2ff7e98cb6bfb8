"""Schemas, readers and sinks."""

from lexiscan.sources import readers, schemas, sinks

__all__ = ["readers", "schemas", "sinks"]
