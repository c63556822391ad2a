SELECT *, (score > 0.5)::INTEGER AS prediction FROM holdout_scores WHERE conversion IN (0, 1) AND score BETWEEN 0 AND 1
