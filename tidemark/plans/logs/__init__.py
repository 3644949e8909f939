"""Web server log analysis: lines, records, server runs, deployments and failures."""
