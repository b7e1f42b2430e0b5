SELECT (round(abs(age_exposure - bm_exposure), 1) <= 1) IS TRUE AS passed,
       age_exposure AS age_mart_exposure_py, bm_exposure AS bm_mart_exposure_py,
       round(abs(age_exposure - bm_exposure), 1) AS absolute_diff_py, 1::DOUBLE AS tolerance_py
FROM check_marts_reconcile
