"""DataFrame -> DataFrame operators that the jobs in ``leadflow.plans`` compose."""
