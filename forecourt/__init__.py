"""forecourt: a Spark-native car-sales warehouse.

The library lands raw sales rows by high-water mark (bronze), derives the
enriched layer (silver) and keeps a star schema of four dimensions and one
fact table current with type 1 (SCD-1) upserts (gold). It also carries the
reports, audits, landing-zone checks, streaming jobs and sketches a data team
runs around such a warehouse.

Every job is a DataFrame plan executed by Spark; Python only orchestrates.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
