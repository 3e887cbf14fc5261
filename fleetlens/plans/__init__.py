"""Multi-report jobs: report documents and the fleet digest."""
