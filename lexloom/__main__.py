from lexloom.cli import main

main()
