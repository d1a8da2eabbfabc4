"""DuckDB SQL that states what some jobs return, over the same tables
registered as views under their names.  The statements live beside the
code of their jobs; this module only names them."""

from __future__ import annotations

from .operators.grid import PARAMETER_GRID_SQL
from .plans.experiment import (FIRST_RELATIVE_ERROR_SQL, LINEAR_FIT_SQL, LINEAR_PREDICT_SQL,
                               MEAN_RELATIVE_ERROR_SQL, OVERFITTING_CHECK_SQL, PREDICTION_REPORT_SQL,
                               SINGLE_EXPERIMENT_SQL, WIDEN_FEATURES_SQL)
from .plans.study import PARAMETER_STUDY_SQL
from .jobs import PARTITION_LABEL_SQL
from .plans.online import (ONLINE_ERROR_BY_BATCH_SQL, ONLINE_LINEAR_FIT_SQL, ONLINE_LINEAR_PREDICT_SQL,
                           ONLINE_LINEAR_REGRESSION_SQL)
from .plans.quality import DATASET_PROFILE_SQL, DIMENSION_MISMATCH_CHECK_SQL, DUPLICATE_FILES_SQL
from .sources.datasets import (DECODE_LABELED_POINTS_SQL, QUARANTINE_BAD_LINES_SQL,
                               SCAN_EXPERIMENTS_SQL, SCAN_LABELED_POINTS_SQL)
from .sources.feeds import (BATCH_POINT_COUNT_SQL, TRAINING_PROGRESS_SQL, CLASS_LABEL_CHECK_SQL, DECODE_VECTORS_SQL,
                            ELAPSED_CLOCK_SQL, PAIRED_MICROBATCHES_SQL, PREEXISTING_FILES_SQL,
                            RUNNING_POINT_COUNT_SQL, STREAM_LABELED_POINTS_SQL, STREAM_VECTORS_SQL)


def oracles() -> dict[str, str]:
    return {
        "scan_experiments": SCAN_EXPERIMENTS_SQL,
        "decode_labeled_points": DECODE_LABELED_POINTS_SQL,
        "scan_labeled_points": SCAN_LABELED_POINTS_SQL,
        "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
        "dimension_mismatch_check": DIMENSION_MISMATCH_CHECK_SQL,
        "dataset_profile": DATASET_PROFILE_SQL,
        "duplicate_files": DUPLICATE_FILES_SQL,
        "widen_features": WIDEN_FEATURES_SQL,
        "linear_fit": LINEAR_FIT_SQL,
        "linear_predict": LINEAR_PREDICT_SQL,
        "prediction_report": PREDICTION_REPORT_SQL,
        "mean_relative_error": MEAN_RELATIVE_ERROR_SQL,
        "first_relative_error": FIRST_RELATIVE_ERROR_SQL,
        "overfitting_check": OVERFITTING_CHECK_SQL,
        "single_experiment": SINGLE_EXPERIMENT_SQL,
        "parameter_grid": PARAMETER_GRID_SQL,
        "parameter_study": PARAMETER_STUDY_SQL,
        "paired_microbatches": PAIRED_MICROBATCHES_SQL,
        "preexisting_files": PREEXISTING_FILES_SQL,
        "elapsed_clock": ELAPSED_CLOCK_SQL,
        "stream_labeled_points": STREAM_LABELED_POINTS_SQL,
        "decode_vectors": DECODE_VECTORS_SQL,
        "stream_vectors": STREAM_VECTORS_SQL,
        "class_label_check": CLASS_LABEL_CHECK_SQL,
        "batch_point_count": BATCH_POINT_COUNT_SQL,
        "running_point_count": RUNNING_POINT_COUNT_SQL,
        "training_progress": TRAINING_PROGRESS_SQL,
        "online_linear_fit": ONLINE_LINEAR_FIT_SQL,
        "online_linear_predict": ONLINE_LINEAR_PREDICT_SQL,
        "online_linear_regression": ONLINE_LINEAR_REGRESSION_SQL,
        "online_error_by_batch": ONLINE_ERROR_BY_BATCH_SQL,
        "partition_label": PARTITION_LABEL_SQL,
    }
