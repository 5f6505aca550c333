"""voxelframe: PySpark DataFrame library for segmentation data preparation, evaluation
and training-run analytics.

Sub-packages:

- ``sources``   declared-schema readers of the raw tables, the dataset catalog, case
                validation, and the sinks (model state, predictions, metric and step logs).
- ``functions`` column helpers (rounding, hashing, warm-up schedule, clipping).
- ``operators`` DataFrame -> DataFrame operators: Dice pooling, smoothing and best-epoch
                tracking, step-log analytics, checkpoint policy, segmentation metrics,
                sampling and the per-voxel softmax model.
- ``plans``     end-to-end jobs that read the tables under a root folder and compose
                operators into one result table.
- ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
