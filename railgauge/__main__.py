import sys

from railgauge.cli import main

sys.exit(main())
