-- uses: top_50_report, warehouse_sync_restart
SELECT 'added' AS change, * FROM (FROM warehouse_sync_restart EXCEPT ALL FROM top_50_report)
UNION ALL
SELECT 'removed', * FROM (FROM top_50_report EXCEPT ALL FROM warehouse_sync_restart)
