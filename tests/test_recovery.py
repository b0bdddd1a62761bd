"""Tests that jobs recover from repeated loss of shuffle output, simulating executor failures."""

import pytest

from riskloom.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    neighbors,
    neighbors_sql,
    scores,
    scores_sql,
)
from tests.support import assert_all_match_sql

# Together, these jobs cover range slices, salted joins, staged blocks and Python tasks.
JOBS = {
    features.txn_features: features_sql.TXN_FEATURES,
    features.loan_shortfalls: features_sql.LOAN_SHORTFALLS,
    scores.score_auc: scores_sql.SCORE_AUC,
    scores.blended_score_ranking: scores_sql.BLENDED_SCORE_RANKING,
    exploration.smoker_box_stats: exploration_sql.SMOKER_BOX_STATS,
    neighbors.knn_classify: neighbors_sql.KNN_CLASSIFY,
}


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
def test_stage_retries_produce_same_results(spark, awkward):
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert_all_match_sql(spark, JOBS, awkward)

    jobs = filter(
        None,
        map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids),
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to run again"
