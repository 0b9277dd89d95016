"""Triangle analytics for edge tables and edge streams on Apache Spark."""

from tricorne.operators.graph import Graph

__all__ = ["Graph"]
