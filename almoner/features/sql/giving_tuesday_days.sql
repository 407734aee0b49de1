SELECT tuesday::DATE + unnest([-1, 0, 1])
FROM (VALUES ('2021-11-30'), ('2022-11-29'), ('2023-11-28'), ('2024-12-03'), ('2025-12-02')) days (tuesday)
