"""End products composed from the operators: weekly scores, power ranks, recaps and
reports, incremental ranking and the whole weekly refresh."""
