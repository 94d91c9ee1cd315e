SELECT
    sha256(regionid::VARCHAR) AS region_key,
    regionid AS region_id,
    regionname AS region_name,
    last_updated_date
FROM region_snap
