"""sensorlearn: learning from sensor data on Spark, in batch and on streams.

The package turns raw text lines of labeled points into typed tables, fits
and evaluates linear forecasts by gradient descent over whole parameter grids,
and keeps online linear regression, logistic regression and k-means models up
to date micro-batch by micro-batch.  Every job is a function from DataFrames
to DataFrames; models, predictions and error reports are tables.

Sub-packages:

- ``functions``  column expressions: text decoding, errors, clocks, labels,
  report formatting.
- ``sources``    dataset and feed readers, file streams, CSV sinks.
- ``operators``  reusable table operators: moments, linear fit, scoring,
  parameter grids, ranking, ordered folds, logistic and k-means steps.
- ``plans``      the jobs built from them: studies, experiments, quality
  reports and batch replays of the online learners.
- ``streaming``  the live Structured Streaming jobs with versioned models.
"""

__version__ = "0.1.0"
