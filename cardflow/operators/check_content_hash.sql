-- Fingerprints of the raw (re-cased) and cleaned layers over the landed columns.
WITH comparable AS (
  SELECT trans_num, trans_date_trans_time, cc_num, upper(merchant) AS merchant, upper(category) AS category,
         amt, first, last, upper(gender) AS gender,
         array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
         upper(state) AS state, zip, job, dob, merch_lat, merch_long, is_fraud, source_file
  FROM bronze),
src AS (SELECT sha256(CASE WHEN trans_num IS NULL THEN '~' ELSE CAST(length(trans_num) AS VARCHAR) || ':' || trans_num END
    || CASE WHEN trans_date_trans_time IS NULL THEN '~' ELSE CAST(length(trans_date_trans_time) AS VARCHAR) || ':' || trans_date_trans_time END
    || CASE WHEN cc_num IS NULL THEN '~' ELSE CAST(length(CAST(cc_num AS VARCHAR)) AS VARCHAR) || ':' || CAST(cc_num AS VARCHAR) END
    || CASE WHEN merchant IS NULL THEN '~' ELSE CAST(length(merchant) AS VARCHAR) || ':' || merchant END
    || CASE WHEN category IS NULL THEN '~' ELSE CAST(length(category) AS VARCHAR) || ':' || category END
    || CASE WHEN amt IS NULL THEN '~' ELSE CAST(length(CAST(CAST(amt AS DECIMAL(38,2)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(amt AS DECIMAL(38,2)) AS VARCHAR) END
    || CASE WHEN first IS NULL THEN '~' ELSE CAST(length(first) AS VARCHAR) || ':' || first END
    || CASE WHEN last IS NULL THEN '~' ELSE CAST(length(last) AS VARCHAR) || ':' || last END
    || CASE WHEN gender IS NULL THEN '~' ELSE CAST(length(gender) AS VARCHAR) || ':' || gender END
    || CASE WHEN city IS NULL THEN '~' ELSE CAST(length(city) AS VARCHAR) || ':' || city END
    || CASE WHEN state IS NULL THEN '~' ELSE CAST(length(state) AS VARCHAR) || ':' || state END
    || CASE WHEN zip IS NULL THEN '~' ELSE CAST(length(zip) AS VARCHAR) || ':' || zip END
    || CASE WHEN job IS NULL THEN '~' ELSE CAST(length(job) AS VARCHAR) || ':' || job END
    || CASE WHEN dob IS NULL THEN '~' ELSE CAST(length(strftime(dob, '%Y-%m-%d')) AS VARCHAR) || ':' || strftime(dob, '%Y-%m-%d') END
    || CASE WHEN merch_lat IS NULL THEN '~' ELSE CAST(length(CAST(CAST(merch_lat AS DECIMAL(38,6)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(merch_lat AS DECIMAL(38,6)) AS VARCHAR) END
    || CASE WHEN merch_long IS NULL THEN '~' ELSE CAST(length(CAST(CAST(merch_long AS DECIMAL(38,6)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(merch_long AS DECIMAL(38,6)) AS VARCHAR) END
    || CASE WHEN is_fraud IS NULL THEN '~' ELSE CAST(length(CAST(is_fraud AS VARCHAR)) AS VARCHAR) || ':' || CAST(is_fraud AS VARCHAR) END
    || CASE WHEN source_file IS NULL THEN '~' ELSE CAST(length(source_file) AS VARCHAR) || ':' || source_file END) AS h FROM comparable),
dst AS (SELECT sha256(CASE WHEN trans_num IS NULL THEN '~' ELSE CAST(length(trans_num) AS VARCHAR) || ':' || trans_num END
    || CASE WHEN trans_date_trans_time IS NULL THEN '~' ELSE CAST(length(trans_date_trans_time) AS VARCHAR) || ':' || trans_date_trans_time END
    || CASE WHEN cc_num IS NULL THEN '~' ELSE CAST(length(CAST(cc_num AS VARCHAR)) AS VARCHAR) || ':' || CAST(cc_num AS VARCHAR) END
    || CASE WHEN merchant IS NULL THEN '~' ELSE CAST(length(merchant) AS VARCHAR) || ':' || merchant END
    || CASE WHEN category IS NULL THEN '~' ELSE CAST(length(category) AS VARCHAR) || ':' || category END
    || CASE WHEN amt IS NULL THEN '~' ELSE CAST(length(CAST(CAST(amt AS DECIMAL(38,2)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(amt AS DECIMAL(38,2)) AS VARCHAR) END
    || CASE WHEN first IS NULL THEN '~' ELSE CAST(length(first) AS VARCHAR) || ':' || first END
    || CASE WHEN last IS NULL THEN '~' ELSE CAST(length(last) AS VARCHAR) || ':' || last END
    || CASE WHEN gender IS NULL THEN '~' ELSE CAST(length(gender) AS VARCHAR) || ':' || gender END
    || CASE WHEN city IS NULL THEN '~' ELSE CAST(length(city) AS VARCHAR) || ':' || city END
    || CASE WHEN state IS NULL THEN '~' ELSE CAST(length(state) AS VARCHAR) || ':' || state END
    || CASE WHEN zip IS NULL THEN '~' ELSE CAST(length(zip) AS VARCHAR) || ':' || zip END
    || CASE WHEN job IS NULL THEN '~' ELSE CAST(length(job) AS VARCHAR) || ':' || job END
    || CASE WHEN dob IS NULL THEN '~' ELSE CAST(length(strftime(dob, '%Y-%m-%d')) AS VARCHAR) || ':' || strftime(dob, '%Y-%m-%d') END
    || CASE WHEN merch_lat IS NULL THEN '~' ELSE CAST(length(CAST(CAST(merch_lat AS DECIMAL(38,6)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(merch_lat AS DECIMAL(38,6)) AS VARCHAR) END
    || CASE WHEN merch_long IS NULL THEN '~' ELSE CAST(length(CAST(CAST(merch_long AS DECIMAL(38,6)) AS VARCHAR)) AS VARCHAR) || ':' || CAST(CAST(merch_long AS DECIMAL(38,6)) AS VARCHAR) END
    || CASE WHEN is_fraud IS NULL THEN '~' ELSE CAST(length(CAST(is_fraud AS VARCHAR)) AS VARCHAR) || ':' || CAST(is_fraud AS VARCHAR) END
    || CASE WHEN source_file IS NULL THEN '~' ELSE CAST(length(source_file) AS VARCHAR) || ':' || source_file END) AS h FROM silver),
fp AS (
  SELECT (SELECT count(*) FROM src) AS sr, (SELECT count(*) FROM dst) AS dr,
         (SELECT CAST(coalesce(sum(CAST(('0x' || substr(h, 1, 15)) AS BIGINT)::HUGEINT), 0) AS VARCHAR) FROM src) AS src_fingerprint,
         (SELECT CAST(coalesce(sum(CAST(('0x' || substr(h, 1, 15)) AS BIGINT)::HUGEINT), 0) AS VARCHAR) FROM dst) AS dst_fingerprint)
SELECT 'Content Hash' AS validation_type,
       CASE WHEN sr = dr AND src_fingerprint = dst_fingerprint THEN 'PASS' ELSE 'FAIL' END AS status,
       src_fingerprint, dst_fingerprint
FROM fp
