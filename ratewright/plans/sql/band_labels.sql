-- The three band labels of every value from -1 to 101, which stands for anything higher or null.
SELECT n::INT AS value,
       ['1_18-24', '2_25-34', '3_35-44', '4_45-54', '5_55-64', '6_65-74', '7_75+']
           [least(greatest((n - 5) // 10, 1), 7)] AS age_band,
       ['1_0-1', '2_2-5', '3_6-10', '4_11-15', '5_16+']
           [1 + (n > 1)::INT + (n > 5)::INT + (n > 10)::INT + (n > 15)::INT] AS veh_age_band,
       ['1_floor (BM=50)', '2_51-70', '3_71-100', '4_101+']
           [1 + (n <> 50)::INT + (n > 70)::INT + (n > 100)::INT] AS bm_band
FROM range(-1, 102) numbers(n)
