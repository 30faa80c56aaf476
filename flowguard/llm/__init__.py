"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package.
"""

from flowguard.tasks import ship_module_to_executors

ship_module_to_executors(__name__)
