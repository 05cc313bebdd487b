"""Business vocabulary of the semantic model."""

# Whitespace-separated synonyms that analysts use for each dimension, fact and metric.
SYNONYMS = {
    "dept_name": """
        department_details department_narrative department_overview department_profile department_summary
        dept_description dept_explanation dept_info dept_notes dept_text
    """,
    "employee_age": """
        age_of_employee age_of_staff associate_age employee_years personnel_age staff_age staff_member_age
        team_member_age worker_age worker_years
    """,
    "task_name": "abstract definition details explanation narrative notes overview remarks specification summary",
    "precedence": """
        dominance hierarchy importance order preeminence preference primacy priority rank seniority sequence standing
        superiority urgency weight
    """,
    "schedule_variance_min": """
        planned_vs_actual_minutes schedule_deviation_minutes schedule_difference_min schedule_discrepancy_minutes
        schedule_gap_minutes schedule_offset_min time_deviation_min time_variance_min timing_variance_minutes
        variance_from_schedule_min
    """,
    "task_duration": """
        activity_duration duration_of_task task_elapsed_time task_length task_period task_time task_timespan
        time_spent_on_task time_to_complete_task work_duration
    """,
    "task_id": "task",
    "employee_id": "employee",
    "dept_id": "department",
    "bike_unit_id": "bike",
    "avg_duration": "avg_duration_by_task",
    "distinct_bikes": "daily_bike_output",
    "max_overrun": "max_over_run_by_task",
    "duration_stdev": "task_duration_stdev",
}
