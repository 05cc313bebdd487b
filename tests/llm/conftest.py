from hypothesis import settings

# Disable deadlines: timings are unreliable, as an example may trigger a library import or compete with Spark for CPU.
settings.register_profile("untimed", deadline=None, derandomize=True, database=None)
settings.load_profile("untimed")
