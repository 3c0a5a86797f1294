"""Table operators: screening, dimension joins, reshaping and ordering."""
