-- uses: metrics_view
SELECT rank() OVER (ORDER BY devname, updatetime, sensorname, metric) AS sort_rank, * FROM metrics_view
