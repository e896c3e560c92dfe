SELECT stage, dataset, if(stage IN ('model', 'gate'), 2, 1) AS attempt, row_count, failed, passed FROM refresh_counts
