-- The bucket of a column named pd that holds no NaN.
CASE WHEN pd < 0 OR pd > 1 THEN NULL
     WHEN pd > 0.07::DOUBLE THEN '(>7%)'
     WHEN pd > 0.03::DOUBLE THEN '(3-7%]'
     WHEN pd > 0.01::DOUBLE THEN '(1-3%]'
     ELSE '[0-1%]' END
