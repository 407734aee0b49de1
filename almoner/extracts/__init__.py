"""Stage one: transform raw warehouse tables into clean event tables at donor grain."""
