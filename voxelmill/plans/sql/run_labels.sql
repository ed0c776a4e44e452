-- The twelve runs of a session.
SELECT unnest(['ExtinctionRecall1', 'ExtinctionRecall2', 'ThreatReactivity1', 'ThreatReactivity2', 'WMShapes1',
               'WMShapes2', 'WMFaces1', 'WMFaces2', 'GNG1', 'GNG2', 'GNG3', 'Rest']) AS run
