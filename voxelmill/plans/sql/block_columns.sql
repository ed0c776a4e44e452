-- The column key with one row per logged block and log column.
SELECT log_column, block_name, flag = 1 AS is_expected
FROM column_key UNPIVOT (flag FOR block_name IN (
    extinction_recall_run1 AS ExtinctionRecallRun1, extinction_recall_run2 AS ExtinctionRecallRun2,
    threat_reactivity_run1 AS ThreatReactivityRun1, threat_reactivity_run2 AS ThreatReactivityRun2,
    wm_shapes_run1 AS WMShapesRun1, wm_shapes_run2 AS WMShapesRun2,
    wm_faces_run1 AS WMFacesRun1, wm_faces_run2 AS WMFacesRun2,
    gng_run1 AS GNGRun1, gng_run2and3 AS GNGRun2and3))
