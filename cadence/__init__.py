"""cadence: customer purchase-cadence analytics and sequence classification on Spark.

The library turns a raw purchase log into clean, labelled customer histories,
encodes each history as the fixed-length list of 20-day periods in which the
customer bought, draws reproducible stratified and class-balanced training
sets, and trains, validates, saves and applies a small recurrent classifier
over those sequences.  Every step is a Spark DataFrame job; only class
counts, metrics and model weights ever reach the driver.

Layout:

* ``functions``  - column expressions (labels, elapsed days, periods, padding,
  text parsing) that stay inside Spark's generated code.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, labels,
  sequences, ranking, sampling, metrics, scoring, training).
* ``sources``    - table readers, the drop-line parser, the model store and
  keyed (upsertable) tables.
* ``plans``      - the named jobs: each reads tables from a folder and returns
  the job's result DataFrame.
* ``streaming``  - Structured Streaming versions of ingestion, cleaning,
  targets, sequences and scoring.
"""

from cadence.settings import LogColumns, ModelSettings, SequenceSettings, SplitSettings

__all__ = ["LogColumns", "ModelSettings", "SequenceSettings", "SplitSettings"]
