SELECT *
FROM merged_regional
