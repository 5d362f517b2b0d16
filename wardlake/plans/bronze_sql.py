"""DuckDB reference queries for the bronze layer."""

VALIDATED_SOURCE_ROWS = """
SELECT * REPLACE (
           if(isfinite(valuenum), valuenum, NULL) AS valuenum,
           if(source_table IN ('chartevents', 'labevents'), value,
              if(isfinite(valuenum), valuenum::VARCHAR, NULL)) AS value),
       charttime IS NULL OR label IS NULL OR length(label) > 255
           OR coalesce(length(valueuom) > 50, false) AS refused
FROM (
    SELECT subject_id, hadm_id, stay_id, charttime, storetime, e.itemid, value, valuenum, valueuom,
           false AS error, 'chartevents' AS source_table, label, in_extract, d.itemid AS entry
    FROM chartevents e LEFT JOIN d_items d ON d.itemid = e.itemid
    UNION ALL
    SELECT subject_id, hadm_id, NULL, charttime, storetime, e.itemid, value, valuenum, valueuom,
           flag = 'abnormal', 'labevents', label, in_extract, d.itemid
    FROM labevents e LEFT JOIN d_labitems d ON d.itemid = e.itemid
    UNION ALL
    SELECT subject_id, hadm_id, stay_id, starttime, NULL, e.itemid, NULL, amount, amountuom,
           statusdescription = 'Rewritten', 'inputevents', label, in_extract, d.itemid
    FROM inputevents e LEFT JOIN d_items d ON d.itemid = e.itemid
    UNION ALL
    SELECT subject_id, hadm_id, stay_id, charttime, storetime, e.itemid, NULL, value, valueuom,
           false, 'outputevents', label, in_extract, d.itemid
    FROM outputevents e LEFT JOIN d_items d ON d.itemid = e.itemid)"""

BRONZE_ROWS = f"""
SELECT subject_id, hadm_id, stay_id, charttime, storetime, itemid, label AS parameter_name, value,
       valuenum, valueuom, false AS warning, error, source_table
FROM ({VALIDATED_SOURCE_ROWS}) WHERE in_extract AND NOT refused"""
